"""Beacon lineage and convergence from the checkpoint log.

Beacon hops chain by ``next_id`` = a later row's ``id``.  Following them is a
graph traversal; it runs as a frontier loop in which every round is one
distributed join of the current frontier against the hop table, for all runs,
origins and roots at once.  The hop table is hash-partitioned on its join key
and checkpointed once.  What a round visits for the first time is checkpointed
under the same partitioning, so the next round joins it with the hops and with
everything visited before where it lies, and only newly found rows are
shuffled.  The driver only decides whether another round is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplog.functions.names import cs_device_of_isd_as, profile_of
from hoplog.functions.stats import ecdf, exact_quantiles, pooled_stats
from hoplog.session import fixed_partitions, materialize, materialize_partitioned

BEACON_ACTIONS = ("Originated", "Received", "Propagated")
EVENT_COLUMNS = ["run", "device", "action", "id", "next_id", "seg_id", "start_time", "end_time"]
MAX_ROUNDS = 100_000


class TraversalTooDeep(RuntimeError):
    """Raised instead of silently truncating a traversal that does not converge."""



def _union(pieces: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), pieces)


def unvisited(found: DataFrame, visited: list[DataFrame], keys: list[str]) -> DataFrame:
    """Distinct rows of ``found`` that no piece of ``visited`` holds, partitioned by run and id like the pieces.

    Only ``found`` is shuffled.  Call it with :func:`fixed_partitions`.  An anti
    join would be moved before that shuffle, away from the partitions it needs.
    """
    rows = found.select(*keys).repartition("run", "id").distinct()
    seen = _union(visited).select(*keys, F.lit(True).alias("_seen"))
    return rows.join(seen, keys, "left").where(F.col("_seen").isNull()).select(*keys)


def beacon_events(stamps: DataFrame) -> DataFrame:
    """Originated, Received and Propagated rows with at least one time: first, last time and segment."""
    return stamps.where(F.col("action").isin(*BEACON_ACTIONS) & (F.col("n_times") > 0)).select(
        "run", "device", "action", "id", "next_id", "seg_id",
        F.col("times")[0].alias("start_time"),
        F.element_at("times", -1).alias("end_time"),
    )


def originations(events: DataFrame, origins: list[str] | None = None) -> DataFrame:
    """Originated events, optionally only of the control services of the given ISD-AS names."""
    o = events.where(F.col("action") == "Originated")
    if origins is not None:
        wanted = o.sparkSession.createDataFrame([(x,) for x in origins], "name string").select(
            cs_device_of_isd_as("name").alias("device")
        )
        o = o.join(F.broadcast(wanted.distinct()), "device", "left_semi")
    return o.select("run", "device", "id", "next_id", "seg_id", "start_time", "end_time")


def shared_segments(events: DataFrame) -> DataFrame:
    """Segment ids originated on at least two distinct devices of a run."""
    return (
        events.where((F.col("action") == "Originated") & F.col("seg_id").isNotNull())
        .select("run", "seg_id", "device")
        .distinct()
        .groupBy("run", "seg_id")
        .agg(F.count(F.lit(1)).alias("n_origins"))
        .where(F.col("n_origins") >= 2)
    )


def exclusive_segments(events: DataFrame, shared: DataFrame | None = None) -> DataFrame:
    """Each origin's originated segment ids that no other device of the run originates."""
    shared = shared_segments(events) if shared is None else shared
    own = (
        events.where((F.col("action") == "Originated") & F.col("seg_id").isNotNull())
        .select("run", F.col("device").alias("origin"), "seg_id")
        .distinct()
    )
    return own.join(shared.select("run", "seg_id"), ["run", "seg_id"], "left_anti").select("run", "origin", "seg_id")


def direct_arrivals(events: DataFrame, exclusive: DataFrame | None = None) -> DataFrame:
    """Earliest Received end time per other device on each origin's exclusive segments."""
    exclusive = exclusive_segments(events) if exclusive is None else exclusive
    received = (
        events.where(F.col("action") == "Received")
        .groupBy("run", "seg_id", "device")
        .agg(F.min("end_time").alias("_arr"))
    )
    return (
        received.join(exclusive, ["run", "seg_id"])
        .where(F.col("device") != F.col("origin"))
        .groupBy("run", "origin", "device")
        .agg(F.min("_arr").alias("arrival"))
    )


LABEL_COLUMNS = ["run", "origin", "device", "action", "id", "next_id", "end_time"]
#: Origins of a run whose marks share one number.
WORD_BITS = 64


def reached_ids(steps: DataFrame, marks: DataFrame) -> DataFrame:
    """Carry marks of origins along beacon hops: ``(run, id, word, bits, round)``.

    ``steps`` holds hops ``(run, id, next_id)``, stored by run and id; ``marks``
    the ids that origins reach first, as bits: ``(run, id, word, bits)``.  Marks
    that meet at an id are merged by bitwise OR, and a round passes on only the
    bits that are new at an id, each of them once.
    """
    keys = ["run", "id", "word"]
    pieces: list[DataFrame] = []
    with fixed_partitions(steps.sparkSession):
        for number in range(1, MAX_ROUNDS + 1):
            new = marks.repartition("run", "id").groupBy(*keys).agg(F.bit_or("bits").alias("bits"))
            if pieces:
                seen = _union(pieces).groupBy(*keys).agg(F.bit_or("bits").alias("seen"))
                unseen = F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce("seen", F.lit(0))))
                new = new.join(seen, keys, "left").select(*keys, unseen.alias("bits")).where(F.col("bits") != 0)
            new = materialize(new)
            pieces.append(new.withColumn("round", F.lit(number)))
            if new.isEmpty():
                return _union(pieces)
            marks = steps.join(new, ["run", "id"]).select("run", F.col("next_id").alias("id"), "word", "bits")
    raise TraversalTooDeep(f"labels still growing after {MAX_ROUNDS} rounds")


def label_rounds(events: DataFrame, *, early_stop: bool, shared: DataFrame | None = None,
                 arrivals: DataFrame | None = None) -> DataFrame:
    """Attribute beacon rows on shared segments to origins by following hops.

    Seeds are each origin's Originated rows on shared segments.  A round adds
    every not-Originated row whose ``id`` equals the ``next_id`` of a row
    labelled in the previous round whose action is not Received.  Without
    ``early_stop`` an origin's rounds all count.  With it, they count up to the
    first round in which every device of its direct arrivals holds a labelled
    row, and an origin without direct arrivals keeps only its seeds.

    All rows of one id get the same origins, so the rounds follow ids only; the
    rows are looked up once at the end.
    """
    shared = shared_segments(events) if shared is None else shared
    on_shared = events.join(shared.select("run", "seg_id"), ["run", "seg_id"], "left_semi")
    hops = materialize_partitioned(
        on_shared.where(F.col("action") != "Originated")
        .select("run", "device", "action", "id", "next_id", "end_time")
        .distinct(),
        "run", "id",
    )
    steps = hops.where((F.col("action") != "Received") & F.col("next_id").isNotNull()).select("run", "id", "next_id")
    seeds = materialize(
        on_shared.where(F.col("action") == "Originated")
        .select("run", F.col("device").alias("origin"), "device", "action", "id", "next_id", "end_time")
        .distinct()
    )
    traced = seeds
    if early_stop:
        arrivals = direct_arrivals(events) if arrivals is None else arrivals
        targets = materialize(arrivals.select("run", "origin", "device").distinct())
        traced = seeds.join(targets, ["run", "origin"], "left_semi")
    place = F.row_number().over(Window.partitionBy("run").orderBy("origin")) - 1
    numbers = materialize(
        traced.select("run", "origin").distinct().withColumn("_place", place).select(
            "run", "origin", F.floor(F.col("_place") / WORD_BITS).alias("word"), (F.col("_place") % WORD_BITS).alias("bit")
        )
    )
    same_origin = (F.col("s.run") == F.col("n.run")) & F.col("s.origin").eqNullSafe(F.col("n.origin"))
    marks = traced.alias("s").join(numbers.alias("n"), same_origin).where(F.col("next_id").isNotNull()).select(
        "s.run", F.col("next_id").alias("id"), "word", F.expr("shiftleft(1L, bit)").alias("bits")
    )
    of_origin = reached_ids(steps, marks).select(
        "run", "id", "round", "word",
        F.explode(F.expr(f"filter(sequence(0, {WORD_BITS - 1}), b -> getbit(bits, b) = 1)")).alias("bit"),
    ).join(numbers, ["run", "word", "bit"])
    labelled = hops.join(of_origin, ["run", "id"]).select(*LABEL_COLUMNS, "round")
    if early_stop:
        labelled = materialize(labelled)
        first = labelled.groupBy("run", "origin", "device").agg(F.min("round").alias("round"))
        # a device that is never reached keeps its origin going to the end
        last = F.max(F.coalesce("round", F.lit(MAX_ROUNDS))).alias("last")
        stops = targets.join(first, ["run", "origin", "device"], "left").groupBy("run", "origin").agg(last)
        labelled = labelled.join(stops, ["run", "origin"]).where(F.col("round") <= F.col("last"))
    return seeds.select(*LABEL_COLUMNS).unionByName(labelled.select(*LABEL_COLUMNS))


def attribute_origin(events: DataFrame) -> DataFrame:
    """Rows on shared segments labelled with each origin whose beacon they carry (to the fixpoint)."""
    labelled = label_rounds(events, early_stop=False)
    return labelled.select("run", "origin", "device", "action", "id", "end_time").distinct()


def _device_arrivals(events: DataFrame, *, early_stop: bool = True) -> DataFrame:
    """Per run, origin and device, the earliest time the device held a beacon of that origin.

    Arrivals are the direct arrivals on the origin's exclusive segments and
    the rows traced to the origin on shared segments, traced with the
    convergence stopping rule (or to the fixpoint without ``early_stop``); the
    origin's own labelled rows count too.  ``events`` should be stored: it
    feeds every branch.
    """
    shared = shared_segments(events)
    exclusive = exclusive_segments(events, shared)
    arrivals = direct_arrivals(events, exclusive)
    labelled = label_rounds(events, early_stop=early_stop, shared=shared, arrivals=arrivals)
    return (
        arrivals.select("run", "origin", "device", F.col("arrival").alias("t"))
        .unionByName(labelled.select("run", "origin", "device", F.col("end_time").alias("t")))
        .groupBy("run", "origin", "device")
        .agg(F.min("t").alias("arrival"))
    )


def _first_originations(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("action") == "Originated")
        .groupBy("run", F.col("device").alias("origin"))
        .agg(F.min("start_time").alias("first_origination"))
    )


def _seconds_since_origination(t: str) -> Column:
    return (F.unix_micros(t) - F.unix_micros("first_origination")) / F.lit(1e6)


def origin_convergence(events: DataFrame) -> DataFrame:
    """Seconds from an origin's first origination until its beacons reached every device that got them."""
    # the events feed six branches; parse the checkpoint log once instead of once per branch
    events = materialize(events.select(*EVENT_COLUMNS))
    last = _device_arrivals(events).groupBy("run", "origin").agg(F.max("arrival").alias("last_arrival"))
    return _first_originations(events).join(last, ["run", "origin"], "left").select(
        "run", "origin", _seconds_since_origination("last_arrival").alias("seconds")
    )


def convergence_curve(events: DataFrame) -> DataFrame:
    """Per run, the distribution curve of beacon arrival delays over (origin, device) pairs.

    Each pair's delay is the seconds from the origin's first origination until
    the device first held one of its beacons.  Unlike :func:`origin_convergence`,
    which stops tracing an origin once its direct-arrival devices are reached,
    beacons are traced to the fixpoint, so every device that ever held a beacon
    of the origin is on the curve.  The curve is that of the reachability
    latencies: position ``i`` of ``n`` sorted delays gets ``p = i / n`` and the
    last 1.
    """
    events = materialize(events.select(*EVENT_COLUMNS))
    arrivals = _device_arrivals(events, early_stop=False)
    delays = _first_originations(events).join(arrivals, ["run", "origin"]).select(
        "run", _seconds_since_origination("arrival").alias("seconds")
    )
    return ecdf(delays, ["run"], "seconds")


def network_convergence(per_origin: DataFrame) -> DataFrame:
    """The slowest origin's convergence per run (NULL when no origin has an arrival)."""
    return per_origin.groupBy("run").agg(F.max("seconds").alias("seconds"))


def convergence_by_profile(network: DataFrame) -> DataFrame:
    """Per control-plane profile: runs, runs that converged, median, mean and largest network convergence."""
    with_profile = network.select(profile_of("run").alias("profile"), "run", "seconds")
    counts = with_profile.groupBy("profile").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count("seconds").alias("n_converged"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
    median = exact_quantiles(with_profile, ["profile"], "seconds", {"median_seconds": 0.5}).drop("n")
    return counts.join(median, "profile", "left").select(
        "profile", "n_runs", "n_converged", "median_seconds", "mean_seconds", "max_seconds"
    )


# ----------------------------------------------------------------- lineage trees

HOP_COLUMNS = ["run", "id", "device", "next_id"]


def beacon_roots(raw: DataFrame) -> DataFrame:
    """Per run and id: the smallest device originating it, else the smallest propagating it as next id."""
    ids = raw.select("run", "id").distinct()
    orig = raw.where(F.col("action") == "Originated").groupBy("run", "id").agg(F.min("device").alias("_o"))
    prop = (
        raw.where((F.col("action") == "Propagated") & F.col("next_id").isNotNull())
        .groupBy("run", F.col("next_id").alias("id"))
        .agg(F.min("device").alias("_p"))
    )
    return (
        ids.join(orig, ["run", "id"], "left")
        .join(prop, ["run", "id"], "left")
        .select("run", "id", F.coalesce("_o", "_p").alias("device"))
        .where(F.col("device").isNotNull())
    )


def lineage_edges(raw: DataFrame, seeds: DataFrame, group: str) -> DataFrame:
    """Breadth-first lineage from seed ``(run, <group>, id, device)`` pairs.

    From a pair ``(id, d)``, every not-Originated row with that ``id`` on a
    device other than ``d`` and with a ``next_id`` gives the edge ``d -> device``
    and the pair ``(next_id, device)`` to expand.  Each pair is expanded once per
    group.  Returns ``(run, <group>, parent_device, device, depth)`` with the
    smallest depth (root edges have depth 1).
    """
    hops = materialize_partitioned(
        raw.where((F.col("action") != "Originated") & F.col("next_id").isNotNull())
        .select(*HOP_COLUMNS)
        .distinct(),
        "run", "id",
    )
    pair = ["run", group, "id", "at"]
    frontier = materialize_partitioned(seeds.select("run", group, "id", F.col("device").alias("at")).distinct(), "run", "id")
    visited = [frontier]
    edges = []
    with fixed_partitions(raw.sparkSession):
        for depth in range(1, MAX_ROUNDS + 1):
            step = materialize(
                hops.join(frontier, ["run", "id"]).where(F.col("device") != F.col("at")).select(
                    "run", group, F.col("at").alias("parent_device"), "device", "next_id", F.lit(depth).alias("depth")
                )
            )
            if step.isEmpty():
                break
            edges.append(step.select("run", group, "parent_device", "device", "depth"))
            pairs = step.select("run", group, F.col("next_id").alias("id"), F.col("device").alias("at"))
            frontier = materialize(unvisited(pairs, visited, pair))
            if frontier.isEmpty():
                break
            visited.append(frontier)
        else:
            raise TraversalTooDeep(f"lineage still growing after {MAX_ROUNDS} rounds")
    if not edges:
        schema = f"run string, {group} string, parent_device string, device string, depth int"
        return raw.sparkSession.createDataFrame([], schema)
    return (
        _union(edges)
        .groupBy("run", group, "parent_device", "device")
        .agg(F.min("depth").cast("int").alias("depth"))
    )


def beacon_trees(raw: DataFrame) -> DataFrame:
    """Lineage tree of every originated beacon id, grown from its root device."""
    root_ids = raw.where(F.col("action") == "Originated").select("run", "id").distinct()
    seeds = root_ids.join(beacon_roots(raw), ["run", "id"]).select(
        "run", F.col("id").alias("root_id"), "id", "device"
    )
    return lineage_edges(raw, seeds, "root_id")


def origin_span(raw: DataFrame) -> DataFrame:
    """Merged lineage of every beacon an origin device originated."""
    seeds = raw.where(F.col("action") == "Originated").select(
        "run", F.col("device").alias("origin"), "id", "device"
    )
    return lineage_edges(raw, seeds, "origin")


# ------------------------------------------------------------- hops and reach


def beacon_hops(events: DataFrame) -> DataFrame:
    """Every beacon hop: a Propagated row's ``next_id`` received as ``id`` on another device.

    ``seconds`` runs from the sender starting to propagate to the receiver
    finishing its handling, so it covers sending, transit and reception.  Repeated
    log rows count once.
    """
    sent = (
        events.where((F.col("action") == "Propagated") & F.col("next_id").isNotNull())
        .select("run", F.col("device").alias("sender"), F.col("next_id").alias("id"), F.col("start_time").alias("sent_at"))
        .distinct()
    )
    received = (
        events.where(F.col("action") == "Received")
        .select("run", F.col("device").alias("receiver"), "id", F.col("end_time").alias("received_at"))
        .distinct()
    )
    seconds = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1e6)
    return (
        sent.join(received, ["run", "id"])
        .where(F.col("sender") != F.col("receiver"))
        .select("run", "sender", "receiver", "id", seconds.alias("seconds"))
    )


def hop_delays(events: DataFrame) -> DataFrame:
    """Per run and directed device pair: hop count, mean, median and 95th percentile of hop seconds."""
    keys = ["run", "sender", "receiver"]
    stats = pooled_stats(beacon_hops(events), keys, "seconds", {"median": 0.5, "p95": 0.95})
    return stats.select(*keys, "n", "mean", "median", "p95")


def beacon_reach_summary(trees: DataFrame) -> DataFrame:
    """Per run, how far beacon trees spread: trees with edges, devices reached and depth.

    A tree's size is its number of distinct devices at the receiving end of an
    edge and its depth the largest edge depth.  Returns the number of trees,
    mean and largest size, median and largest depth.
    """
    per_tree = trees.groupBy("run", "root_id").agg(
        F.countDistinct("device").alias("devices"), F.max("depth").alias("depth")
    )
    sizes = per_tree.groupBy("run").agg(
        F.count(F.lit(1)).alias("n_trees"),
        F.avg("devices").alias("mean_devices"),
        F.max("devices").cast("long").alias("max_devices"),
        F.max("depth").cast("int").alias("max_depth"),
    )
    median = exact_quantiles(per_tree, ["run"], "depth", {"median_depth": 0.5}).drop("n")
    return sizes.join(median, "run", "left").select(
        "run", "n_trees", "mean_devices", "max_devices", "median_depth", "max_depth"
    )
