"""Geospatial theft reports: hotspots, proximity, clustering and risk propagation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    dense_rank,
    explode,
    expr,
    floor,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from meterhouse.functions.geo import is_valid_position
from meterhouse.functions.values import is_non_empty
from meterhouse.operators.components import connected_components
from meterhouse.operators.joins import lookup_join
from meterhouse.operators.proximity import MAX_SITES_PER_CELL, SiteIndex, as_sites
from meterhouse.plans.selections import with_theft_flag
from meterhouse.plans.staging import load_all_staged
from meterhouse.scratch import discard, materialize
from meterhouse.sources.layouts import RECORDS, THEFTS

POSITION_COLUMNS = ["x", "y"]
CELLS_PER_DEGREE = 100
# Accounts with the same site and base score always score the same, so two scores per site suffice.
BASE_SCORES = {"clean": 0.0, "caught": 1.0}
STEPS_PER_CHECKPOINT = 10


def load_located_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Load each account with its minimum valid (x, y) position and a ``theft`` flag."""
    records, thefts = load_all_staged(spark, folder, RECORDS, THEFTS)
    positions = (
        records.filter(is_non_empty("acct_nbr") & is_valid_position(col("x"), col("y")))
        .groupBy("acct_nbr")
        .agg(F.min(struct(*POSITION_COLUMNS)).alias("position"))
        .select("acct_nbr", "position.*")
    )
    return with_theft_flag(positions, thefts, ["acct_nbr"])


def theft_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Count accounts and thefts per grid cell, with the theft rate over its 3x3 neighbourhood."""
    cell_x, cell_y = (floor(col(axis) * CELLS_PER_DEGREE) for axis in POSITION_COLUMNS)
    cells = (
        load_located_accounts(spark, folder)
        .groupBy(cell_x.alias("x"), cell_y.alias("y"))
        .agg(count("*").alias("accounts"), count_if("theft").alias("thefts"))
    )
    is_own_cell = expr("int(x = cell_x AND y = cell_y)")
    return (
        cells.withColumn("cell_x", expr("explode(sequence(x - 1, x + 1))"))
        .withColumn("cell_y", expr("explode(sequence(y - 1, y + 1))"))
        .groupBy("cell_x", "cell_y")
        .agg(
            F.sum(is_own_cell * col("accounts")).alias("account_count"),
            F.sum(is_own_cell * col("thefts")).alias("theft_count"),
            (F.sum("thefts") / F.sum("accounts")).alias("area_rate"),
        )
        .filter("account_count > 0")
    )


def nearby_thefts(
    spark: SparkSession,
    folder: str,
    radius_m: float = 500.0,
    sites_per_cell: int = MAX_SITES_PER_CELL,
) -> DataFrame:
    """For each account, count other theft accounts in the radius and find the nearest distance."""
    accounts = materialize(load_located_accounts(spark, folder))
    sites = _build_account_sites(accounts)
    theft_sites = sites.filter("thefts > 0")
    index = SiteIndex(theft_sites, radius_m, sites_per_cell)
    theft_counts = _sum_over_neighbours(
        index, index.links(sites), theft_sites, "thefts"
    )
    site_stats = sites.join(theft_counts, "site").join(
        index.nearest_other(sites), "site", "left"
    )

    own_theft = col("theft").cast("int")
    return lookup_join(accounts, site_stats, POSITION_COLUMNS, "left").select(
        "acct_nbr",
        zeroifnull(col("around") - own_theft).alias("theft_count"),
        when(col("thefts") > own_theft, 0.0)
        .otherwise(col("distance_m"))
        .alias("nearest_m"),
    )


def theft_clusters(
    spark: SparkSession,
    folder: str,
    radius_m: float = 500.0,
    core_size: int = 3,
    sites_per_cell: int = MAX_SITES_PER_CELL,
) -> DataFrame:
    """Cluster theft accounts by density (DBSCAN).

    An account is a core point if at least ``core_size`` theft accounts, including itself, lie
    within the radius. Core points within the radius of each other form a cluster, labelled with
    their smallest account number. A border point joins the adjacent cluster with the lowest label.
    """
    accounts = materialize(load_located_accounts(spark, folder).filter("theft"))
    sites = _build_account_sites(accounts)
    index = SiteIndex(sites, radius_m, sites_per_cell)
    links = materialize(index.links(sites))
    dense_sites = _sum_over_neighbours(index, links, sites, "accounts").filter(
        col("around") >= core_size
    )
    cores = materialize(
        sites.join(dense_sites, "site").withColumn("cell", index.close_cell())
    )

    # Core points in one ``close_cell`` are all neighbours, so the graph needs one node per cell.
    reachable_cells = lookup_join(
        links, index.per_node(cores, cell=F.min("cell")), ["node"]
    )
    reachable_cells = materialize(reachable_cells.select("site", "cell").distinct())
    edges = reachable_cells.join(
        cores.select("site", col("cell").alias("home")), "site"
    )
    components = connected_components(edges.select("home", "cell")).toDF(
        "cell", "component"
    )

    def with_component(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, components, ["cell"], "left")
        return joined.withColumn("component", coalesce("component", "cell"))

    labels = (
        with_component(cores)
        .groupBy("component")
        .agg(F.min("first_account").alias("name"))
    )
    clusters = (
        lookup_join(with_component(reachable_cells), labels, ["component"])
        .groupBy("site")
        .agg(F.min("name").alias("cluster_account"))
    )
    core_flags = cores.select("site", lit(True).alias("is_core"))
    assignments = sites.join(clusters, "site").join(core_flags, "site", "left")
    return (
        lookup_join(accounts, assignments, POSITION_COLUMNS, "left")
        .fillna({"is_core": False})
        .select("acct_nbr", "is_core", "cluster_account")
    )


def theft_risk_spread(
    spark: SparkSession,
    folder: str,
    radius_m: float = 150.0,
    steps: int = 10,
    sites_per_cell: int = MAX_SITES_PER_CELL,
) -> DataFrame:
    """Score each account from 0 to 1 by propagating theft risk across neighbouring accounts.

    An account's base score is 1 if it has a theft and 0 otherwise. Scores are initialized to the
    base score, and each iteration sets them to the average of the base and the neighbours' mean.
    """
    accounts = materialize(load_located_accounts(spark, folder))
    sites = _build_account_sites(accounts)
    index = SiteIndex(sites, radius_m, sites_per_cell)
    adjacency, routing_table = _build_tiled_adjacency(index, sites)

    scores = checkpoint = sites.withColumns(
        {name: lit(base) for name, base in BASE_SCORES.items()}
    )
    for step in range(1, steps + 1):
        scores = _propagate_scores_once(scores, index, adjacency, routing_table)
        if step % STEPS_PER_CHECKPOINT == 0 or step == steps:
            scores = materialize(scores)
            discard(checkpoint)
            checkpoint = scores
    discard(adjacency, routing_table)

    located_scores = scores.join(sites.select("site", *POSITION_COLUMNS), "site")
    return lookup_join(accounts, located_scores, POSITION_COLUMNS).selectExpr(
        "acct_nbr", "neighbour_count", "least(if(theft, caught, clean), 1D) AS risk"
    )


def _build_tiled_adjacency(
    index: SiteIndex, sites: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize the adjacency lists, one row per tile, and a node-to-tile routing table.

    The routing table lists the ``tiles`` that need each node's score. Within a tile, a node is
    addressed by its ``slot``: its index in the sorted list of nodes that the tile needs.
    """
    self_links = sites.selectExpr("site", "site AS node", "true AS is_own")
    links = index.links(sites).withColumn("is_own", lit(False)).union(self_links)
    slot = dense_rank().over(Window.partitionBy("tile").orderBy("node")) - 1
    tiled_links = materialize(
        links.join(index.tiles(sites), "site").withColumn("slot", slot)
    )
    members = tiled_links.groupBy("tile", "site").agg(
        expr("max(slot) FILTER (WHERE is_own) AS own"),
        expr("collect_list(slot) FILTER (WHERE NOT is_own) AS slots"),
    )
    member = struct("site", "own", "slots")
    adjacency = materialize(
        members.groupBy("tile").agg(collect_list(member).alias("members"))
    )
    routing_table = materialize(
        tiled_links.groupBy("node").agg(collect_set("tile").alias("tiles"))
    )
    discard(tiled_links)
    return adjacency, routing_table


def _propagate_scores_once(
    scores: DataFrame, index: SiteIndex, adjacency: DataFrame, routing_table: DataFrame
) -> DataFrame:
    """Run one iteration. ``mass`` is the sum of account scores, per node and then per neighbourhood.

    Only the scores are shuffled, each to a few nearby tiles; all iterations reuse a single shuffle
    of the links.
    """
    state_columns = ["accounts", "thefts", *BASE_SCORES]
    weighted = scores.withColumn(
        "mass", expr("(accounts - thefts) * clean + thefts * caught")
    )
    nodes = index.per_node(
        weighted, **{name: F.sum(name) for name in [*state_columns, "mass"]}
    )
    nodes_by_tile = (
        nodes.join(routing_table, "node")
        .withColumn("tile", explode("tiles"))
        .groupBy("tile")
        .agg(sort_array(collect_list(struct(*nodes.columns))).alias("nodes"))
    )

    def aggregate_neighbours(member: Column) -> Column:
        def sum_field(name: str, initial: Column) -> Column:
            return aggregate(
                member.slots, initial, lambda acc, slot: acc + get("nodes", slot)[name]
            )

        return struct(
            member.site.alias("site"),
            *(get("nodes", member.own)[name].alias(name) for name in state_columns),
            sum_field("mass", lit(0.0)).alias("mass"),
            sum_field("accounts", lit(-1).cast("bigint")).alias("neighbour_count"),
        )

    aggregated = adjacency.join(nodes_by_tile, "tile").select(
        inline(transform("members", aggregate_neighbours))
    )

    def compute_next_score(name: str) -> Column:
        neighbour_mean = try_divide(col("mass") - col(name), "neighbour_count")
        return (BASE_SCORES[name] + zeroifnull(neighbour_mean)) / 2

    return aggregated.withColumns(
        {name: compute_next_score(name) for name in BASE_SCORES}
    )


def _build_account_sites(accounts: DataFrame) -> DataFrame:
    positions = accounts.groupBy(*POSITION_COLUMNS).agg(
        count("*").alias("accounts"),
        count_if("theft").alias("thefts"),
        F.min("acct_nbr").alias("first_account"),
    )
    return as_sites(positions, *POSITION_COLUMNS)


def _sum_over_neighbours(
    index: SiteIndex, links: DataFrame, sites: DataFrame, column: str
) -> DataFrame:
    """For each linked site, sum ``column`` over the sites within the radius, as ``around``."""
    nodes = index.per_node(sites, **{column: F.sum(column)})
    return (
        lookup_join(links, nodes, ["node"])
        .groupBy("site")
        .agg(F.sum(column).alias("around"))
    )


JOBS = [theft_hotspots, nearby_thefts, theft_clusters, theft_risk_spread]
