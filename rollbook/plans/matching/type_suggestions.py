"""Predict a workout's event type from its name and notes, since imported workouts have no event type."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    expr,
    lit,
    lower,
    regexp_extract_all,
)

from rollbook.functions.text import WHITESPACE
from rollbook.plans.matching.holdout import is_held_out
from rollbook.scratch import materialize

# Suggestions are limited to the top N most frequent event types.
NUM_CLASSES = 8
# All words are hashed into this many buckets. Most buckets stay empty, so the smoothing parameter is kept small.
WORD_BUCKETS, SMOOTHING = 1 << 16, 0.1


def suggest_types(
    instances: DataFrame, type_links: DataFrame, model_path: str
) -> DataFrame:
    """Train on labelled workouts outside the holdout set, save the model, and score every workout with notes.

    A workout has a ``label`` only if it is linked to exactly one of the most frequent types.
    """
    links = materialize(
        type_links.where("kind = 'instance'")
        .selectExpr("owner_id AS id", "event_type_id")
        .distinct()
        .join(instances.select("id"), "id", "semi")
    )
    top_types = (
        links.groupBy("event_type_id")
        .count()
        .orderBy(desc("count"), "event_type_id")
        .take(NUM_CLASSES)
    )
    classes = [row.event_type_id for row in top_types]
    labels = (
        links.where(col("event_type_id").isin(classes))
        .groupBy("id")
        .agg(expr("IF(count(*) = 1, min(event_type_id), NULL) AS label"))
    )
    workouts = materialize(
        _filter_with_notes(instances)
        .join(labels, "id", "left")
        .withColumn("held_out", is_held_out("id"))
    )
    model = train_model(
        workouts.where("label IS NOT NULL AND NOT held_out"),
        fallback=classes[0] if classes else None,
    )
    model.save(model_path)
    predictions = model.transform(_tokenize(workouts))
    return predictions.selectExpr(
        "id AS event_instance_id", "label", "held_out", "suggested_type_id"
    )


def suggest_with_saved_model(instances: DataFrame, model_path: str) -> DataFrame:
    """Predict event types for new workouts using a model saved by ``suggest_types``."""
    predictions = PipelineModel.load(model_path).transform(
        _tokenize(_filter_with_notes(instances))
    )
    return predictions.selectExpr("id AS event_instance_id", "suggested_type_id")


def train_model(training_data: DataFrame, fallback: int | None) -> PipelineModel:
    """Fit Naive Bayes on word counts, which takes one pass. With no training data, the model predicts ``fallback``."""
    type_ids = training_data.selectExpr("sort_array(collect_set(label))").first()[0]
    if not type_ids:
        return PipelineModel(
            [
                _build_suggestion_transformer(
                    "NULL" if fallback is None else str(fallback)
                )
            ]
        )
    type_ids_sql = f"array({', '.join(f'{type_id}L' for type_id in type_ids)})"
    stages = [
        HashingTF(numFeatures=WORD_BUCKETS, inputCol="words", outputCol="features"),
        NaiveBayes(labelCol="class_number", smoothing=SMOOTHING),
        _build_suggestion_transformer(f"{type_ids_sql}[CAST(prediction AS INT)]"),
    ]
    label_index = expr(f"array_position({type_ids_sql}, label) - 1")
    return Pipeline(stages=stages).fit(
        _tokenize(training_data).withColumn("class_number", label_index)
    )


def _build_suggestion_transformer(type_id_sql: str) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, CAST({type_id_sql} AS BIGINT) AS suggested_type_id FROM __THIS__"
    )


def _filter_with_notes(instances: DataFrame) -> DataFrame:
    return instances.where(col("backblast").rlike(f"[^{WHITESPACE}]")).select(
        "id", "name", "backblast"
    )


def _tokenize(workouts: DataFrame) -> DataFrame:
    text = lower(concat_ws(" ", "name", "backblast"))
    return workouts.withColumn("words", regexp_extract_all(text, lit(r"\p{L}+"), 0))
