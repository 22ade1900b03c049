"""Jobs that store assessments and publish community tables into a table store.

``store_root`` is the folder of the table store; by default a fresh folder
below the cluster's checkpoint folder. Every write is idempotent: running a
job again over the same input adds no rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allelix.operators import entities
from allelix.operators.assessment import scored_requests
from allelix.session import fresh_dir
from allelix.sources.store import TableStore
from allelix.sources.tables import Tables, read_table, spread

# Key columns that identify a stored row of each entity table.
ENTITY_KEYS = {
    "runs": ["run_id"],
    "run_variants": ["run_id"],  # all lines of a run are appended by one job
    "run_assessments": ["run_id"],
    "run_alternatives": ["run_id"],
}


def _store(spark: SparkSession, store_root: str | None, purpose: str) -> TableStore:
    return TableStore(spark, store_root or fresh_dir(spark, purpose))


def store_assessments(store: TableStore, requests: DataFrame) -> DataFrame:
    """Assess ``requests`` and append runs, parsed variants, assessments and alternatives.

    The scored requests are persisted with their parsed lines while the four
    tables are appended, so each VCF text is parsed once (lineage recomputes a
    lost partition). Returns the stored runs of this batch (lazy).
    """
    scored = scored_requests(requests, "basic", keep_lines=True).drop("vcf_content").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = entities.assessment_entities(requests, scored)
        for name, df in tables.items():
            store.append_new(df, name, ENTITY_KEYS[name])
    finally:
        scored.unpersist()
    batch = requests.select(F.col("request_id").alias("_id")).distinct()
    runs = store.read("runs")
    return runs.join(batch, runs.run_id.eqNullSafe(batch["_id"]), "left_semi").select(
        "run_id", F.col("run_id").alias("request_id"), "user_id", "drug_name", "risk_score", "risk_level", "explanation",
        "created_at")


def persist_assessments(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    store = _store(spark, store_root, "persist_assessments")
    return store_assessments(store, spread(Tables(spark, folder).assessment_requests))


def publish_runs(store: TableStore, runs: DataFrame, assessments: DataFrame, alternatives: DataFrame) -> DataFrame:
    """Bring the community runs, alternatives and variant lines up to date; returns the community runs.

    Alternatives and assessments may arrive after their run was published: alternatives are told
    apart by their own id, and runs whose published rows differ by now are replaced in one step. Variant
    lines are published where the store keeps them. A job that stops halfway is made good by the next one.
    """
    community = entities.community_runs(runs, assessments)
    stored = store.read("community_runs")
    outdated = stored.join(community.select("run_id"), "run_id", "left_semi").exceptAll(
        store.conformed(community, "community_runs")).select("run_id").distinct()
    if not outdated.isEmpty():
        both = stored.withColumn("_new", F.lit(False)).unionByName(store.conformed(community, "community_runs").withColumn("_new", F.lit(True)))
        marked = both.join(outdated.withColumn("_outdated", F.lit(True)), "run_id", "left")
        store.replace("community_runs", marked.where(F.col("_new") == F.col("_outdated").isNotNull()).select(stored.columns))
    store.append_new(community, "community_runs", ["run_id"])
    store.append_new(alternatives, "community_alternatives", ["run_id", "alternative_id"])
    if store.exists("run_variants"):
        lines = store.read("run_variants").withColumn("run_variant_id", F.xxhash64("run_id", "line_no"))
        publish_variants(store, runs, lines)
    return community


def sync_community(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return publish_runs(_store(spark, store_root, "sync_community"), t.runs, t.run_assessments, t.run_alternatives)


def publish_variants(store: TableStore, runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Append stored variant lines that are not published yet; returns the community table."""
    store.append_new(entities.community_variants(runs, lines), "community_variants", ["run_id", "run_variant_id"])
    return store.read("community_variants")


def community_variants_sync(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    store = _store(spark, store_root, "community_variants")
    return publish_variants(store, Tables(spark, folder).runs, read_table(spark, folder, "runs_variants"))


def publish_community_facts(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    store = _store(spark, store_root, "community_facts")
    facts = entities.community_facts(t.runs, t.run_assessments)
    store.append_new(facts, "community_facts", ["run_id"])
    return facts


def log_assessment_events(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    store = _store(spark, store_root, "assessment_events")
    events = entities.assessment_events(Tables(spark, folder).runs)
    store.append_new(events, "analytics_events", ["run_id"])
    return events


def create_tables(spark: SparkSession, folder: str | None = None, store_root: str | None = None) -> DataFrame:
    """Create every table of the store if absent (twice, to show it is safe to repeat)."""
    store = _store(spark, store_root, "tables")
    store.create_tables()
    return store.create_tables()


def purge_runs(store: TableStore, run_ids: DataFrame) -> DataFrame:
    """Remove runs, all their child rows and logged events; returns the remaining runs."""
    for table in ("analytics_events", "run_alternatives", "run_assessments", "run_variants", "runs"):
        store.purge(table, run_ids)
    return store.read("runs")
