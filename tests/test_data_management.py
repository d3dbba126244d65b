"""Linkage, audits and releases on small made-up exports."""

import random

import pytest

from cohortlens.plans.export_changes import export_changes
from cohortlens.plans.forms import form_completion
from cohortlens.plans.linkage import candidate_pairs, link_prescreens, link_quality, normalized_contacts
from cohortlens.plans.release import released_calls, released_records
from cohortlens.sources.schemas import DIARY_CALLS, VISIT_RECORDS


def misspelt(rng, name):
    i = rng.randrange(len(name) - 1)
    return name[:i] + name[i + 1] + name[i] + name[i + 2 :]


def test_links_find_people_and_leave_relatives_apart(spark):
    """Made-up people; a third of them return with a misspelt name, a new phone or a swapped birth date."""
    rng = random.Random(8)
    firsts, lasts = ["Maria", "Jonas", "Petra", "Oliver", "Sandra", "Dimitri", "Wanda", "Casper"], ["Ashby"] * 6 + ["Kelmore", "Brandt", "Ulmann", "Vossberg"]
    person = lambda: [rng.choice(firsts), rng.choice(lasts), f"{rng.randrange(1950, 2000)}-{rng.randrange(1, 13):02d}-{rng.randrange(1, 29):02d}", str(rng.randrange(2 * 10**9, 9 * 10**9)), rng.choice(["05000"] * 3 + ["05011", "05023", "05091"])]
    screened = [(f"S{i}", *person()) for i in range(400)]
    again, truth = [], {}
    for i, (sid, first, last, born, phone, area) in enumerate(screened[:240]):
        change = i % 6
        first = misspelt(rng, first) if change == 0 else first.upper() + " " if change == 1 else first
        phone = person()[3] if change == 2 else f"({phone[:3]}) {phone[3:6]}-{phone[6:]}" if change == 3 else phone
        born = None if change == 4 else born
        again.append((f"r{i}", "uvm", first, last, born, phone, None if change == 5 else area))
        truth[f"r{i}"] = sid
    relatives = [(f"k{i}", "uvm", "Bartholomew", last, "1931-07-30", phone, area) for i, (_, _, last, _, phone, area) in enumerate(screened[:60])]
    strangers = [(f"x{i}", "uvm", *person()) for i in range(300)]
    nobody = [("n1", "uvm", None, None, None, None, None), ("n2", "uvm", "", " ", "unknown", "-", "")]
    before = spark.createDataFrame(again + relatives + strangers + nobody, "redcap_id string, site string, first_name string, last_name string, birth_date string, phone string, zip string")
    contacts = spark.createDataFrame(screened, "screen_id string, first_name string, last_name string, birth_date string, phone string, zip string")
    links = link_prescreens(before, contacts)
    got = {r.redcap_id: r.screen_id for r in links.collect()}
    assert sum(got.get(r) == s for r, s in truth.items()) >= 0.97 * len(truth)
    assert not [r for r in got if r[0] in "kn"] and sum(r[0] == "x" for r in got) <= 3
    named = spark.createDataFrame([("r0", "S0"), ("r1", "S2"), ("x0", "S9"), ("r2", "gone"), ("r3", None)], "redcap_id string, screen_subjectid string")
    assert tuple(link_quality(links, named, contacts).first()) == (3, 1, 1)


def test_pairs_that_share_details_are_met_once(spark):
    """Made-up people: one shares every detail and is listed twice, one shares a phone, one nothing."""
    person = ("Maria", "Ashby", "1970-02-03", "8025550101", "05000")
    schema = "id string, first_name string, last_name string, birth_date string, phone string, zip string"
    left = normalized_contacts(spark.createDataFrame([("r1", *person), ("r1", *person)], schema), "id")
    others = [("s1", *person), ("s2", "Jonas", "Brandt", None, person[3], None), ("s3", "Petra", "Ulmann", "1981-05-06", None, "05011")]
    pairs = candidate_pairs(left, normalized_contacts(spark.createDataFrame(others, schema), "id"))
    assert sorted(r.b.id for r in pairs.collect()) == ["s1", "s2"]
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[: plan.index("Join")]


CELLS = "screen_id string, redcap_event_name string, redcap_repeat_instance int, n int, score double, note string"


def test_changes_turn_the_old_export_into_the_new_one(spark):
    rng = random.Random(9)
    row = lambda i: (f"s{i}", rng.choice(["e1", "e2"]), rng.choice([None, 1]), rng.choice([None, 1]), rng.choice([None, 14.0, 0.5]), rng.choice([None, "", "a", "A "]))
    old = {r[:3]: r for r in map(row, range(80))}
    new = {k: r if rng.random() < 0.5 else (*k, *row(0)[3:]) for k, r in old.items() if rng.random() < 0.8} | {r[:3]: r for r in map(row, range(100, 110))}
    twice = [("t", "e1", None, 1, 1.0, "x"), ("t", "e1", None, 2, 1.0, "x")]  # a record with two different rows
    frame = lambda rows: spark.createDataFrame(rows, CELLS)
    older, newer = frame([*old.values()] * 2 + twice), frame([*new.values(), *twice[:1]])
    changes = export_changes(older, newer).collect()
    assert [tuple(r) for r in changes if r.screen_id == "t"] == [("t", "e1", None, "ambiguous", None, None, None)]

    text = lambda r: dict(zip(("n", "score", "note"), (None if v is None else str(v) for v in r[3:])))
    built = {k: text(r) for k, r in old.items()}
    for r in sorted((r for r in changes if r.screen_id != "t"), key=lambda r: r.column_name is not None):
        key = tuple(r)[:3]
        if r.column_name is None:
            assert r.change in ("added", "removed")
            if r.change == "added":
                built[key] = dict.fromkeys(("n", "score", "note"))
        else:
            assert built[key][r.column_name] == r.old_value != r.new_value
            built[key][r.column_name] = r.new_value
    for key in {tuple(r)[:3] for r in changes if r.change == "removed"}:
        assert set(built.pop(key).values()) == {None}
    assert built == {k: text(r) for k, r in new.items()}
    assert export_changes(older, older).count() == 0


def test_forms_left_empty_and_never_opened(spark):
    records = spark.createDataFrame([("X-A1", "e", None, 1, None, None), ("X-A1", "e", None, 1, None, None), ("X-A2", "e", None, None, None, ""), ("X-A3", "e", 1, None, None, None)],
        "screen_id string, redcap_event_name string, redcap_repeat_instance int, sl_status int, screen_age double, nonmed_note string")
    status = [("X-A1", None, "sl", 2), ("X-A1", None, "screen", 1), ("X-A1", None, "nonmed", None), ("X-A2", None, "nonmed", 0), ("X-A3", None, "sl", 2), ("X-A3", 1, "sl", 2), ("?", None, "sl", 0)]
    forms = spark.createDataFrame([(s, "e", n, f, v) for s, n, f, v in status], "screen_id string, redcap_event_name string, redcap_repeat_instance int, form_name string, form_status int")
    got = {(r.project, r.form_name): tuple(r)[4:] for r in form_completion(forms, records).collect()}
    # forms, never opened, incomplete, unverified, complete, left empty
    assert got == {("Project 1", "sl"): (3, 0, 0, 0, 3, 2), ("Project 1", "screen"): (1, 0, 0, 1, 0, 1), ("Project 1", "nonmed"): (2, 1, 1, 0, 0, 0), (None, "sl"): (1, 0, 1, 0, 0, 1)}


def test_release_is_linkable_and_names_nobody(spark):
    record = lambda **v: tuple(v.get(f.name) for f in VISIT_RECORDS)
    call = lambda **v: tuple(v.get(f.name) for f in DIARY_CALLS)
    records = spark.createDataFrame([
        record(screen_id="X-A0001", redcap_event_name="s", screen_date="2022-01-05", screen_age=95.0), record(screen_id="X-A0001", redcap_event_name="s", screen_date="2022-01-05", screen_age=95.0),
        record(screen_id="X-A0001", redcap_event_name="b", ps2_date=" 2022-2-1", screen_age=89.0), record(screen_id="X-A0002", redcap_event_name="s", screen_date="01/02/2022"),
    ], VISIT_RECORDS)
    calls = spark.createDataFrame([call(subjectid="xa0001", calldate="1/4/22", daynumber=3, studycigs=" 3", cigs=2), call(subjectid="X-A0007", calldate="1/4/2022"), call(calldate="x")], DIARY_CALLS)
    kept, heard = released_records(records, "made-up secret").collect(), released_calls(calls, records, "made-up secret").collect()
    values = {(r.redcap_event_name, r.screen_day, r.ps2_day, r.screen_age) for r in kept}
    assert len(kept) == 3 and values == {("s", 0, None, 90.0), ("b", None, 27, 89.0), ("s", None, None, None)}
    first = next(r for r in heard if r.daynumber == 3)
    own = {r.subject_key for r in kept if r.screen_age}
    assert own == {first.subject_key} and (first.call_day, first.cigs, first.studycigs) == (-1, 2.0, 3.0)
    assert len({r.subject_key for r in heard}) == 3 and sum(r.call_day is None for r in heard) == 2
    assert not own & {r.subject_key for r in released_records(records, "another secret").collect()}
    with pytest.raises(ValueError):
        released_records(records, "")
