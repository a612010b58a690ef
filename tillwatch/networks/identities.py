"""Link clients by shared passport or phone. Each shared value is one graph node and is never expanded into pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    struct,
)

from tillwatch.functions.text import null_if_empty
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.graphs import connected_components, nearest_sources
from tillwatch.operators.joins import skew_safe_join
from tillwatch.rules.documents import current_blacklist
from tillwatch.runtime import materialize


def _tagged_identifier(column: str) -> Column:
    """Prefix a value with its column name so that a passport never matches a phone. Empty values become null."""
    return concat(lit(f"{column}:"), null_if_empty(col(column)))


def shared_identifiers(clients: DataFrame) -> DataFrame:
    """Return one row per ``client_id`` and shared ``identifier``, with the identifier's smallest client id as ``first_client``."""
    identifiers = array(_tagged_identifier("passport_num"), _tagged_identifier("phone"))
    client_identifiers = clients.select(
        "client_id", explode(identifiers).alias("identifier")
    ).dropna()
    shared = (
        client_identifiers.groupBy("identifier")
        .agg(F.min("client_id").alias("first_client"), count("*").alias("clients"))
        .filter(col("clients") > 1)
        .drop("clients")
    )
    return skew_safe_join(client_identifiers, shared, ["identifier"])


def find_rings(clients: DataFrame) -> DataFrame:
    """Return each linked client with its ring, the connected component formed by shared identifiers."""
    edges = shared_identifiers(clients).select(
        col("client_id").alias("a"), col("first_client").alias("b")
    )
    members = connected_components(edges).toDF("client_id", "ring_id")
    rings = (
        members.join(clients, "client_id")
        .groupBy("ring_id")
        .agg(
            count("*").alias("ring_size"),
            count_distinct(null_if_empty(col("passport_num"))).alias("ring_passports"),
        )
    )
    return skew_safe_join(members, rings, ["ring_id"]).select(
        "client_id", *rings.columns
    )


def distances_from_blacklist(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return each client connected to a currently blacklisted client, with the nearest one and the hop count.

    The search runs on a graph of identifiers, where only a client who shares both a passport and a phone
    forms an edge. All other clients are one hop beyond their nearest identifier.
    """
    sources = skew_safe_join(
        clients, current_blacklist(blacklist), ["passport_num"]
    ).select("client_id", col("client_id").alias("source"), lit(0).alias("hops"))
    client_identifiers = materialize(
        shared_identifiers(clients).drop("first_client"), "shared-identifiers"
    )
    edges = client_identifiers.groupBy("client_id").agg(
        F.min("identifier").alias("a"), F.max("identifier").alias("b")
    )
    source_nodes = client_identifiers.join(sources, "client_id").select(
        col("identifier").alias("node"), "source"
    )

    distances = nearest_sources(edges, source_nodes).select(
        col("node").alias("identifier"),
        (col("distance") + 1).cast("int").alias("hops"),
        "source",
    )
    return (
        union_by_name(
            [sources, skew_safe_join(client_identifiers, distances, ["identifier"])]
        )
        .groupBy("client_id")
        .agg(
            F.min(struct("hops", col("source").alias("source_client"))).alias("nearest")
        )
        .select("client_id", "nearest.*")
    )
