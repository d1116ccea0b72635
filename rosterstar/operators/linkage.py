"""Linking records of the same person across ids: connected components over shared keys.

Rows are linked when they share a key (for people: the normal form of the name together with a birth date or an
appointment date). Each id is linked to the smallest id of its key, so a key shared by very many ids costs one grouped
minimum and no pairs, and keys with a single id drop out at once. Components then form by two alternating steps, each of
which moves links to a smaller neighbour: chains halve from round to round instead of passing labels link by link. Each
round's links are checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterstar.functions.text import folded_name
from rosterstar.session import checkpoint_root


def components_of_links(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node of a link between two different nodes; component is the smallest node it reaches."""
    checkpoint_root(links.sparkSession)
    high, low = F.greatest(left, right).alias("node"), F.least(left, right).alias("near")
    links = links.select(high, low).where("node != near").distinct().checkpoint()
    state = None
    while True:
        # The same links twice running mean that each node is linked to its component's smallest node alone.
        found = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)")).alias("sum")).first()
        if found == state or found["n"] == 0:
            return links.select("node", F.col("near").alias("component")).unionByName(links.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct())
        state = found
        # Larger neighbours of each node move to the smallest node around it.
        both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        moved = both.where("near > node").join(least, "node").select(F.col("near").alias("node"), F.least("node", "least").alias("near")).distinct()
        # Then each node and its smaller neighbours move to the smallest of these.
        least = moved.groupBy("node").agg(F.min("near").alias("least"))
        joined = moved.join(least, "node")
        links = joined.select("node", F.col("least").alias("near")).unionByName(joined.where("near != least").select(F.col("near").alias("node"), F.col("least").alias("near"))).distinct().checkpoint()


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, component) for every node with a key; component is the smallest node that shared keys link it to."""
    keyed = edges.select(F.col(node).alias("node"), F.col(key).alias("key")).where(F.col("key").isNotNull() & F.col("node").isNotNull())
    shared = keyed.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    components = components_of_links(keyed.join(shared, "key").select("node", "first"), "node", "first")
    found = keyed.select("node").distinct().join(components, "node", "left")
    return found.select(F.col("node").alias(node), F.coalesce("component", "node").alias("component"))


def person_link_keys(rows: DataFrame, id_col: str = "id", name_col: str = "name", date_cols=("date_of_birth", "date_of_appointment")) -> DataFrame:
    """(id, key) pairs: normal name plus each non-null date, tagged by which date it is."""
    normal = rows.select(id_col, folded_name(F.col(name_col)).alias("__n"), *date_cols).where(F.col("__n").isNotNull())
    keys = F.array(
        *[
            F.when(F.col(d).isNotNull(), F.concat_ws("\u0001", F.col("__n"), F.lit(d), F.col(d).cast("string")))
            for d in date_cols
        ]
    )
    return normal.select(F.col(id_col).alias("node"), F.explode(F.array_compact(keys)).alias("key"))


def link_person_records(rows: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per distinct id: ``person_id``, the smallest id connected to it (itself if none)."""
    components = connected_components(person_link_keys(rows, id_col))
    ids = rows.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    joined = ids.join(components, ids[id_col] == components["node"], "left")
    return joined.select(ids[id_col].alias("id"), F.coalesce(F.col("component"), ids[id_col]).alias("person_id"))
