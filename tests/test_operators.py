"""Test the skew-safe operators against simple per-key reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    spark_partition_id,
    timestamp_micros,
    timestamp_seconds,
    when,
)

from loanflow.functions.times import DAY
from loanflow.operators import keyed
from loanflow.operators.asof import asof_join
from loanflow.operators.comparison import have_same_keys, reconcile_keys
from loanflow.operators.components import connected_components
from loanflow.operators.markov import removal_probabilities
from loanflow.operators.ordered import (
    assign_balanced_blocks,
    find_runs,
    with_lag_and_lead,
    with_running_totals,
)
from tests.support import (
    assert_same_rows,
    compute_conversion_probability,
    frame,
    rows,
    settings,
)

BLOCK_SIZES = (1, 3, 10, 1000)


@pytest.fixture(scope="module")
def series():
    """Return sorted (position, value) pairs per key, including gaps, long runs and a null key."""
    rng = random.Random(5)
    specs = {
        "hot": (150, 0.5),
        "steady": (60, 0.05),
        None: (20, 0.3),
        "single": (1, 0.5),
    }

    def generate_points(count, probability_of_one):
        positions = sorted(rng.sample(range(-50, 150), count))
        return [
            (position, int(rng.random() < probability_of_one)) for position in positions
        ]

    return {key: generate_points(*spec) for key, spec in specs.items()}


def as_frame(spark, series):
    keys, positions, values = zip(
        *((key, *point) for key, points in series.items() for point in points)
    )
    return frame(spark, key=keys, place=positions, value=values)


def get_block_id(block_size):
    return floor(col("place") / block_size)


@pytest.mark.parametrize("size", BLOCK_SIZES)
def test_lag_and_lead_cross_block_boundaries(spark, series, size):
    result = with_lag_and_lead(
        as_frame(spark, series), ["key"], ["place"], get_block_id(size), ["place"]
    )
    expected = set()
    for key, points in series.items():
        positions = [None, *(position for position, _ in points), None]
        expected |= {
            (key, *window) for window in zip(positions, positions[1:], positions[2:])
        }
    assert Counter(
        rows(result, "key", "before.place", "place", "after.place")
    ) == Counter(expected)


@pytest.mark.parametrize("size", BLOCK_SIZES)
def test_running_totals_carry_across_blocks(spark, series, size):
    df = as_frame(spark, series)
    result = with_running_totals(df, ["key"], ["place"], get_block_id(size), ["value"])
    expected = [
        (key, position, running_total, sum(value for _, value in points))
        for key, points in series.items()
        for (position, _), running_total in zip(
            points, accumulate(value for _, value in points)
        )
    ]
    totals = rows(result, "key", "place", "value_so_far", "value_overall")
    assert Counter(totals) == Counter(expected)


@pytest.mark.parametrize("size", BLOCK_SIZES)
def test_runs_are_merged_and_numbered_across_blocks(spark, series, size):
    result = find_runs(
        as_frame(spark, series),
        ["key"],
        ["place"],
        get_block_id(size),
        ["place", "value"],
        lambda previous, current: previous["value"] != current["value"],
    )
    expected = []
    for key, points in series.items():
        runs = [
            [position for position, _ in run]
            for _, run in groupby(points, lambda point: point[1])
        ]
        padded = [[None], *runs, [None]]
        for run_no, (prev_run, run, next_run) in enumerate(
            zip(padded, runs, padded[2:]), 1
        ):
            expected.append(
                (key, run_no, len(run), prev_run[-1], run[0], run[-1], next_run[0])
            )
    position_cols = (
        f"{struct_col}.place" for struct_col in ("before", "first", "last", "after")
    )
    assert Counter(rows(result, "key", "run_no", "size", *position_cols)) == Counter(
        expected
    )


@pytest.mark.parametrize("instant", [5000, 123_456])
def test_balanced_blocks_preserve_order_and_split_skewed_timestamp(spark, instant):
    micros = when(col("id") % 3 == 0, instant).when(col("id") > 1, col("id") * 1001)
    skewed_df = spark.range(9000).withColumn("instant", timestamp_micros(micros))
    order_by = ["instant", "id"]
    blocks_df = skewed_df.orderBy(order_by).select(
        assign_balanced_blocks(skewed_df, order_by).alias("block")
    )
    block_ids = [block_id for (block_id,) in blocks_df.collect()]
    assert block_ids == sorted(block_ids) and max(Counter(block_ids).values()) < 1000
    assert "from_json" not in blocks_df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize(
    ("back", "ahead"), [(0, 0), (2, 0), (2, 2), (3 * DAY, 0), (0, DAY)]
)
def test_asof_join_matches_nearest_event_within_tolerance(spark, back, ahead):
    rng = random.Random(7)

    def generate_records(count):
        keys = rng.choices(["hot", "hot", "hot", "cold", None], k=count)
        seconds = [
            rng.randrange(-2, 7) * DAY + rng.randrange(-3, 4) for _ in range(count - 1)
        ]
        return list(zip(range(count), keys, [*seconds, None]))

    def to_timestamped_df(name, records):
        ids, keys, seconds = zip(*records)
        time_col = timestamp_seconds("second").alias(f"{name}_time")
        return frame(spark, **{name: ids}, key=keys, second=seconds).select(
            name, "key", time_col
        )

    def find_nearest_event(key, probe_time):
        candidates = [
            (abs(event_time - probe_time), event_time, -event_id)
            for event_id, event_key, event_time in events
            if None not in (key, probe_time, event_time) and key == event_key
            if -back <= event_time - probe_time <= ahead
        ]
        return -min(candidates)[2] if candidates else None

    probes = generate_records(300)
    events = generate_records(60)
    joined_df = asof_join(
        to_timestamped_df("probe", probes),
        to_timestamped_df("event", events),
        ["key"],
        row_time="probe_time",
        event_time="event_time",
        prefer=desc("event"),
        look_back=back,
        look_ahead=ahead,
    )
    expected = [
        (probe_id, find_nearest_event(key, probe_time))
        for probe_id, key, probe_time in probes
    ]
    assert Counter(rows(joined_df, "probe", "event")) == Counter(expected)


@pytest.mark.parametrize("max_links_in_task", [0, 10_000])
def test_connected_components_handles_chains_stars_and_cycles(spark, max_links_in_task):
    nodes = random.Random(3).sample(range(400), 400)
    chain = nodes[:200]
    star = nodes[200:390]
    cycle = nodes[390:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(cycle * 2),
        (999, 999),
    ]
    src, dst = zip(*edges)
    result = connected_components(frame(spark, one=src, other=dst), max_links_in_task)
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    ]
    assert Counter(rows(result)) == Counter(expected)


@pytest.mark.parametrize("more_states", ["", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"])
def test_removal_probabilities_match_reference_implementation(spark, more_states):
    journeys = [(states, True) for states in ("aab", "c", "abcb")]
    journeys += [(states, False) for states in ("ba", "d", "cc")]
    journeys += [
        (more_states[n::n] + "a", n % 3 == 0) for n in range(1, len(more_states))
    ]
    counts = defaultdict(lambda: [0, 0, 0])
    for states, converted in journeys:
        for position, transition in enumerate(pairwise([*states, None])):
            deltas = (1, position == 0, converted and transition[1] is None)
            counts[transition] = [
                total + delta for total, delta in zip(counts[transition], deltas)
            ]
    column_names = ("state", "next_state", "steps", "starts", "conversions")
    columns = zip(*((*transition, *totals) for transition, totals in counts.items()))

    result = removal_probabilities(frame(spark, **dict(zip(column_names, columns))))

    touches = Counter("".join(states for states, _ in journeys))
    baseline = compute_conversion_probability(journeys)
    expected = [
        (
            state,
            touches[state],
            baseline,
            compute_conversion_probability(journeys, state),
        )
        for state in touches
    ]
    assert_same_rows(rows(result), sorted(expected))


def test_slowly_mixing_chain_is_solved_in_blocks_without_apply_in_pandas(
    spark, monkeypatch
):
    monkeypatch.setattr("pyspark.sql.GroupedData.applyInPandas", None)
    monkeypatch.setattr(
        "loanflow.operators.markov._VALUES_PER_PASS", 100, raising=False
    )
    # Three journeys: a million a-b cycles (converted), a only (not converted), b only (converted).
    num_cycles = 10**6
    transitions_df = frame(
        spark,
        state=["a", "a", "b", "b"],
        next_state=["b", None, "a", None],
        steps=[num_cycles, 1, num_cycles - 1, 2],
        starts=[1, 1, 0, 1],
        conversions=[0, 0, 0, 2],
    )
    row_a, row_b = rows(removal_probabilities(transitions_df))
    assert (row_a[:2], row_b[:2]) == (("a", num_cycles + 1), ("b", num_cycles + 1))
    assert row_a[2:] == pytest.approx((2 / 3, 2 / (num_cycles + 1) / 3), rel=1e-8)
    assert row_b[2:] == pytest.approx((2 / 3, 0), rel=1e-8)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, True), (10, False)])
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", limit)
    keys = ["hot"] * 50 + [None, "unknown"]
    names = {"hot": "H", None: "N", "unused": "U"}
    lookup_df = frame(spark, key=list(names), name=list(names.values()))
    input_df = frame(spark, key=keys, number=range(52))

    result = keyed.LookupTable(lookup_df, ["key"]).join(input_df)

    assert Counter(rows(result)) == Counter(
        (key, n, names.get(key)) for n, key in enumerate(keys)
    )
    assert (
        "broadcast" in result._jdf.queryExecution().analyzed().toString()
    ) == is_broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join_and_spreads_duplicates_across_partitions(
    spark, how
):
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 50 > 0, col("id"))
    skewed_df = spark.range(0, 9000, numPartitions=30).select(join_key.alias("key"))
    lookup_df = spark.range(1, 3000, 2).select(col("id").cast("int").alias("key"), "id")
    no_broadcast_or_aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, no_broadcast_or_aqe_conf):
        joined_df = keyed.skew_join(skewed_df, lookup_df, ["key"], how)
        assert rows(joined_df) == rows(skewed_df.join(lookup_df, "key", how))
        assert max(Counter(rows(joined_df, spark_partition_id())).values()) < 3000


def test_group_aggregate_is_added_to_every_row(spark):
    keys = ["hot"] * 50 + [None, None, "single"]
    df = frame(spark, key=keys, number=range(53))
    result = keyed.with_group_aggregate(
        df, ["key"], "total", F.sum, col("number"), ["number"]
    )
    totals = Counter(rows(result, "key", "total"))
    assert totals == {("hot", 1225): 50, (None, 101): 2, ("single", 52): 1}


def test_key_mismatch_is_detected_despite_equal_row_counts(spark):
    source_df = frame(spark, key=["a", "b", "c"])
    target_df = frame(spark, key=["a", "a", "d"])
    assert rows(reconcile_keys(source_df, target_df, "key")) == [(3, 3, 2, 2)]
    assert not have_same_keys(source_df, target_df, "key")


@pytest.mark.parametrize(
    ("copied", "is_same"),
    [("cab", True), ("ab", False), ("abcc", False), ("abcxx", False)],
)
def test_key_comparison_ignores_order_but_detects_duplicates(spark, copied, is_same):
    source_df = frame(spark, key=list("abc"))
    target_df = frame(spark, key=list(copied))
    assert have_same_keys(source_df, target_df, "key") == is_same
