"""Classification metrics, all derived from a small table of counts per true and predicted class."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainline.functions.numbers import all_not_null, safe_divide
from grainline.operators.partitioning import collect_at_most
from grainline.operators.splits import MAX_LABELS
from grainline.sources.tables import create_local_df

MACRO, WEIGHTED = "macro avg", "weighted avg"
SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def count_outcomes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows by the keys, ``truth`` and ``pred``, ignoring rows where any of these is null."""
    return (
        df.filter(all_not_null(*keys, "truth", "pred"))
        .groupBy(*keys, "truth", "pred")
        .count()
    )


def build_confusion_matrices(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every cell of each group's confusion matrix, including zeros, with classes indexed in sorted order."""
    # Referencing the counts stops the optimiser from deriving the class names with a second scan of the input.
    observed = outcomes.filter(F.col("count") > 0)
    class_names = observed.select(
        *keys, F.explode(F.array("truth", "pred")).alias("name")
    ).distinct()
    classes = class_names.withColumn(
        "number", F.row_number().over(Window.partitionBy(*keys).orderBy("name")) - 1
    )
    cells = classes.toDF(*keys, "truth", "truth_no").join(
        classes.toDF(*keys, "pred", "pred_no"), list(keys)
    )
    return cells.join(outcomes, [*keys, "truth", "pred"], "left").fillna(0, "count")


def build_classification_reports(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1, ``support`` and ``correct`` per class, plus macro and weighted averages."""
    class_name = F.col("class_name")
    count = F.col("count")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    class_counts = (
        outcomes.withColumn(
            "class_name", F.explode(F.array_distinct(F.array("truth", "pred")))
        )
        .groupBy(*keys, class_name)
        .agg(
            count_where(F.col("truth") == class_name).alias("support"),
            count_where(F.col("pred") == class_name).alias("predicted"),
            count_where(F.col("truth") == F.col("pred")).alias("correct"),
        )
    )
    scores = (
        safe_divide("correct", "predicted"),
        safe_divide("correct", "support"),
        safe_divide(2 * F.col("correct"), F.col("support") + F.col("predicted")),
    )
    # Each class contributes to three report rows: its own and the two averages.
    row_specs = [
        ("class", class_name.cast("string"), F.lit(1)),
        (MACRO, F.lit(""), F.lit(1)),
        (WEIGHTED, F.lit(""), F.col("support")),
    ]
    row_structs = [
        F.struct(
            F.lit(row_type).alias("row_type"),
            title.alias("title"),
            weight.cast("double").alias("weight"),
        )
        for row_type, title, weight in row_specs
    ]
    return (
        class_counts.select("*", F.inline(F.array(*row_structs)))
        .groupBy(*keys, "row_type", F.col("title").alias("class_name"))
        .agg(
            *(
                safe_divide(F.sum(score * F.col("weight")), F.sum("weight")).alias(n)
                for n, score in zip(SCORE_COLUMNS, scores)
            ),
            F.sum("support").alias("support"),
            F.sum("correct").alias("correct"),
        )
    )


@dataclass(frozen=True)
class EvaluationResult:
    """Classification metrics. Confusion matrix rows are labels and columns are predictions, in ascending order."""

    num_samples: int
    num_unscored: int
    accuracy: float
    confusion_matrix: list[list[int]]
    classification_report: dict

    def f1(self, average: str) -> float:
        return self.classification_report.get(average, {}).get("f1-score", 0.0)


def evaluate(predictions: DataFrame) -> EvaluationResult:
    """Evaluate ``prediction`` against ``label`` in one pass. Null predictions only count towards ``num_unscored``."""
    outcomes = predictions.groupBy(
        F.col("label").alias("truth"), F.col("prediction").alias("pred")
    ).count()
    outcome_rows = collect_at_most(
        outcomes, MAX_LABELS**2, "pairs of label and prediction"
    )
    scored_rows = [row for row in outcome_rows if row.pred is not None]
    counts = {(truth, pred): count for truth, pred, count in scored_rows}
    classes = sorted({name for pair in counts for name in pair})
    num_samples = sum(counts.values())
    accuracy = sum(counts.get((name, name), 0) for name in classes) / max(
        num_samples, 1
    )

    report_df = build_classification_reports(
        create_local_df(predictions.sparkSession, scored_rows, outcomes.schema), []
    )
    report = {
        row.class_name
        or row.row_type: {
            "precision": row.precision_score,
            "recall": row.recall_score,
            "f1-score": row.f1_score,
            "support": row.support,
        }
        for row in sorted(collect_at_most(report_df, len(classes) + 2, "report lines"))
    }
    return EvaluationResult(
        num_samples,
        sum(row["count"] for row in outcome_rows) - num_samples,
        accuracy,
        [[counts.get((truth, pred), 0) for pred in classes] for truth in classes],
        report | {"accuracy": accuracy},
    )
