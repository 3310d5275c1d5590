"""Property tests: random payloads give the same reasons and values as the plain-Python rules."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from test_ingest_brute_force import AS_OF, classify, expected_event_ts, expected_payout
from wagerflow.operators import ingest

KEYS = ["event_ts", "bet_id", "user_id", "game_id", "stake_amount", "odds", "payout", "sport", "Odds"]

scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(10**12), max_value=10**13),
    st.floats(min_value=-1e6, max_value=2e9, allow_nan=False, allow_infinity=False),
    st.sampled_from(["10.5", "abc", "", " 7 ", "2024-01-01T00:00:00Z", "2024-01-01 02:00:00+02:00", "2024", "nope"]),
    st.text(max_size=6),
)
values = st.one_of(scalars, st.lists(scalars, max_size=2))
payloads = st.dictionaries(st.sampled_from(KEYS), values, max_size=len(KEYS))


def _encode(doc, mode):
    text = json.dumps(doc, ensure_ascii=mode == 0)
    if mode == 1:
        text = text + " x"
    if mode == 2:
        text = "[" + text + "]"
    return text.encode()


@settings(
    max_examples=4,
    deadline=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(st.lists(st.tuples(payloads, st.sampled_from([0, 0, 0, 3, 1, 2])), min_size=40, max_size=40))
def test_random_payloads_match_plain_python(spark, cases):
    # Made-up payloads generated for the test.
    rows = [(i, AS_OF + dt.timedelta(seconds=i), _encode(doc, mode)) for i, (doc, mode) in enumerate(cases)]
    df = spark.createDataFrame(rows, "msg_id bigint, publish_ts timestamp, value binary")
    got = {r.msg_id: r for r in ingest.parse_messages(df, AS_OF).collect()}
    for msg_id, _, value in rows:
        reason, doc = classify(value)
        row = got[msg_id]
        assert row.reason == reason, (value, row.reason, reason)
        if doc is not None:
            assert row.event_ts == expected_event_ts(doc), value
            assert row.payout == expected_payout(doc), value
