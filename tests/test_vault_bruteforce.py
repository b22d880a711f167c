"""Satellite and hub loads against a direct simulation of the sequential runs."""

import dataclasses
import datetime as dt
import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from granary.operators import staging as S
from granary.operators import vault as V

T = dt.datetime
RUNS = S.monthly_runs(T(2024, 1, 1), 5)
CODES = ["ab", "AB", " ab", "cd"]
MODELS = ["m1", "M1", "m2"]
TIMES = [T(2023, 12, 1), T(2024, 1, 1), T(2024, 1, 15), T(2024, 2, 1), T(2024, 3, 10), T(2024, 4, 20), T(2024, 6, 1)]


def h(text: str) -> str:
    return hashlib.md5(text.upper().encode()).hexdigest().upper()


def norm(v) -> str:
    return "" if v is None else str(v).strip()


def simulate(states, full_snapshot):
    """Run by run, exactly as the loads are specified, on plain Python values."""
    hub, open_versions, versions = {}, {}, []
    for run in RUNS:
        visible = [s for s in set(states) if max(s[3], s[4] or s[3]) <= run.run_ts]
        current = {}
        for s in visible:
            key = s[0]
            rank = (s[3], s[4] is not None, s[1], s[2], s[4] or T(1, 1, 1))
            if key not in current or rank > current[key][0]:
                current[key] = (rank, s)
        staged = [s for _, s in current.values()
                  if full_snapshot or s[3] >= run.mark or (s[4] is not None and s[4] >= run.mark)]
        by_hash = {}
        for s in staged:
            k = h(norm(s[0]))
            by_hash.setdefault(k, []).append(s)
        for k, rows in by_hash.items():
            if k not in hub:
                hub[k] = (min(r[0] for r in rows), run.run_ts)
            row = min(rows, key=lambda r: (r[0], h(";".join(norm(x) for x in r[:3])), r[4] is not None))
            diff = h(";".join(norm(x) for x in row[:3]))
            if row[4] is not None:
                if k in open_versions:
                    versions[open_versions.pop(k)][1] = run.run_ts
            elif k not in open_versions or versions[open_versions[k]][2] != diff:
                if k in open_versions:
                    versions[open_versions.pop(k)][1] = run.run_ts
                versions.append([run.run_ts, None, diff, k])
                open_versions[k] = len(versions) - 1
    return ({k: v for k, v in hub.items()},
            sorted((v[3], v[0], v[1], v[2]) for v in versions))


state = st.tuples(st.sampled_from(CODES), st.sampled_from(MODELS), st.sampled_from([100, 200]),
                  st.sampled_from(TIMES), st.one_of(st.none(), st.sampled_from(TIMES)))


@settings(max_examples=int(__import__('os').environ.get('VAULT_CASES', '8')), deadline=None)
@given(st.lists(state, min_size=1, max_size=12), st.booleans())
def test_hub_and_satellite_match_simulation(spark, states, full_snapshot):
    states = [s for s in states if s[4] is None or s[4] >= s[3]]
    if not states:
        return
    df = spark.createDataFrame(states, "aircraft_code string, model string, range int, last_update timestamp_ntz, "
                                       "deleted timestamp_ntz")
    spec = dataclasses.replace(S.SOURCES["aircrafts_data"], full_snapshot=full_snapshot)
    staged = S.stage(df, spec, RUNS)
    want_hub, want_versions = simulate(states, full_snapshot)

    hub_spec = V.SPECS["hubaircrafts"]
    empty_hub = spark.createDataFrame([], V.hub_schema(hub_spec, staged.schema["aircraft_code"].dataType))
    got_hub = {r.hubaircraftshashkey: (r.aircraft_codeid, r.loaddate)
               for r in V.hub_new_rows(empty_hub, staged, hub_spec).collect()}
    assert got_hub == want_hub

    sat_spec = V.SPECS["sataircrafts"]
    empty = spark.createDataFrame([], V.sat_log_schema(sat_spec, staged.schema))
    hist = V.satellite_history(V.sat_new_events(empty, staged, sat_spec), sat_spec).collect()
    got = sorted((r.hubaircraftshashkey, r.loaddate, r.loadenddate, r.hashdiff) for r in hist)
    assert got == want_versions
