"""Record linkage: which records belong together through identifiers in any written form."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redacta import workspace
from redacta.config import DEFAULT_CONFIG
from redacta.functions.identifiers import link_digest, normal_card_id, plain_text, with_normal_subject
from redacta.operators.linkage import component_sizes, connected_components, links_to_least
from redacta.operators.persons import probable_persons
from redacta.queries.common import records, requests


def _link_edges(recs: DataFrame) -> DataFrame:
    """A row per record and identifier, which a keyed digest stands for: links are stored, identifiers are not."""
    by_subject = (with_normal_subject(recs.select("token_id", "ssn"), "ssn", "normal_ssn")
                  .filter(F.col("normal_ssn").isNotNull())
                  .select("token_id", F.concat(F.lit("s:"), F.col("normal_ssn")).alias("link")))
    by_card = (recs.select("token_id", normal_card_id("rg").alias("normal_rg"))
               .filter(F.col("normal_rg").isNotNull())
               .select("token_id", F.concat(F.lit("r:"), F.col("normal_rg")).alias("link")))
    return by_subject.unionByName(by_card).select("token_id", link_digest(F.col("link"), secrets.token_hex(32)).alias("link"))


def components_of(spark: SparkSession, recs: DataFrame) -> DataFrame:
    """Component (least linked token id) of every record, stored in the work area."""
    workspace.work_root(spark)
    return connected_components(recs.select("token_id"), _link_edges(recs))


def linked_records_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Records grouped by the transitive closure of shared normal ssn or rg values."""
    return components_of(spark, records(spark, folder))


def erasure_scope_with_links(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: records exact matching erases, and all records linked to them."""
    recs = records(spark, folder)
    reqs = (requests(spark, folder)
            .filter(F.col("ssn").isNotNull() & (F.col("ssn") != DEFAULT_CONFIG.sentinel))
            .select("receipt_handle", "Hash", "ssn"))
    workspace.work_root(spark)
    links = links_to_least(_link_edges(recs))
    wanted = reqs.select("ssn").distinct()
    direct = recs.select("token_id", "ssn").join(wanted, "ssn", "left_semi")
    per_component = (direct.join(links, "token_id", "left").groupBy("ssn", F.coalesce("component", "token_id").alias("component"))
                     .agg(F.count(F.lit(1)).alias("_direct")))
    # A record without links is a component of its own.
    scope = (per_component.join(component_sizes(links), "component", "left").groupBy("ssn")
             .agg(F.sum("_direct").alias("direct_records"), F.sum(F.coalesce("size", F.lit(1))).alias("linked_records")))
    zero = F.lit(0).cast("bigint")
    return (reqs.join(scope, "ssn", "left")
            .select("receipt_handle", "Hash",
                    F.coalesce(F.col("direct_records").cast("bigint"), zero).alias("direct_records"),
                    F.coalesce(F.col("linked_records").cast("bigint"), zero).alias("linked_records")))


def probable_same_person(spark: SparkSession, folder: str, least: float = 0.95) -> DataFrame:
    """Records that are probably one person's although no identifier links them all.

    They agree on at least two of name, birthday and place (zip code and house number).  ``linked`` is
    the least record of the person's that identifiers link a record with; each ``person`` has several.
    """
    recs, key = records(spark, folder), secrets.token_hex(32)
    name = plain_text(F.when(F.col("name") != DEFAULT_CONFIG.sentinel, F.col("name")))
    number = plain_text(F.when(F.col("number") != DEFAULT_CONFIG.sentinel, F.col("number")))
    place = F.when(F.length(number) > 0, F.concat_ws("/", F.col("zip_code").cast("string"), number))
    said = {"name": F.when(F.length(name) > 0, name), "birthday": F.col("birthday").cast("string"),
            "place": F.when(F.col("zip_code").isNotNull(), place)}
    path = f"{workspace.new_run_dir(spark, 'persons')}/said"  # digests: only their equality counts
    recs.select("token_id", *[link_digest(value, key).alias(c) for c, value in said.items()]).write.parquet(path)
    persons = probable_persons(spark.read.parquet(path), list(said), least=least)
    linked = components_of(spark, recs.join(persons.select("token_id"), "token_id", "left_semi")).withColumnRenamed("component", "linked")
    rows = persons.join(linked, "token_id")
    several = rows.groupBy("person").agg(F.min("linked").alias("_a"), F.max("linked").alias("_b")).where("_a != _b")
    return rows.join(several, "person", "left_semi").select("person", "token_id", "linked", "probability")
