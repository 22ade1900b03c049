"""Model quality: accuracy, exact ROC AUC and per-class reports.

AUC uses MLlib's ``BinaryClassificationEvaluator`` with ``numBins=0``: a
distributed sort of the scores and a trapezoid over every distinct threshold,
which equals the probability that a random positive outscores a random
negative with ties counted one half.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def exact_auc(df: DataFrame, score: str, label: str) -> float:
    """ROC AUC of a double score against a 0/1 label; 0.5 when a class is absent."""
    counts = df.agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")).first()
    if not counts.pos or not counts.neg:
        return 0.5
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    data = df.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label))
    return float(ev.evaluate(data))


def accuracy(df: DataFrame, score: str, label: str, threshold: float = 0.5) -> float:
    """Share of rows where (score > threshold) equals the label."""
    r = df.agg(F.avg(((F.col(score) > threshold).cast("int") == F.col(label)).cast("double"))).first()[0]
    return float(r) if r is not None else 0.0


def evaluate_models(df: DataFrame, label: str, models: dict[str, str]) -> DataFrame:
    """One row per model: rows, accuracy and AUC of its probability column against ``label``."""
    data = df.where(F.col(label).isNotNull()).select(label, *set(models.values())).cache()
    try:
        n = data.count()
        rows = [(name, n, accuracy(data, col, label), exact_auc(data, col, label)) for name, col in models.items()]
    finally:
        data.unpersist()
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(rows, "model string, rows bigint, accuracy double, auc double")


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, macro and weighted means, and accuracy.

    One aggregate counts the four (label, prediction) cells; the report rows are
    derived from that single row, and 0/0 is reported as 0.
    """
    y, p = F.col(label), F.col(prediction)
    c = df.where(y.isNotNull()).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))

    def div(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    s1, s0 = tp + fn, tn + fp
    total = s0 + s1
    p1, r1 = div(tp, tp + fp), div(tp, s1)
    p0, r0 = div(tn, tn + fn), div(tn, s0)
    m = c.select(p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"), s0.alias("s0"), s1.alias("s1"),
                 total.alias("total"), div(tp + tn, total).alias("acc"))
    f0 = div(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0"))
    f1 = div(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1"))
    m = m.withColumn("f0", f0).withColumn("f1", f1)

    def weighted(a, b):
        return div(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("total"))

    def row(name, prec, rec, f, support):
        return F.struct(F.lit(name).alias("class"), prec.cast("double").alias("precision"),
                        rec.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        support.cast("bigint").alias("support"))

    col = F.col
    rows = F.array(
        row("0", col("p0"), col("r0"), col("f0"), col("s0")),
        row("1", col("p1"), col("r1"), col("f1"), col("s1")),
        row("macro avg", (col("p0") + col("p1")) / 2, (col("r0") + col("r1")) / 2, (col("f0") + col("f1")) / 2,
            col("total")),
        row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), col("total")),
        row("accuracy", col("acc"), col("acc"), col("acc"), col("total")))
    return m.select(F.inline(rows)).select("class", "precision", "recall", "f1", F.col("support").cast("bigint"))
