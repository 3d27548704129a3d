"""Score candidate pairs of duplicate users with a model trained on past merge requests."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, regexp_replace, substring_index

from rollbook.functions.text import edit_similarity, folded
from rollbook.operators.joins import lookup_join, self_join_pairs
from rollbook.plans.matching.holdout import is_held_out
from rollbook.plans.merges.requests import check_requests, members
from rollbook.scratch import materialize

# Two users form a candidate pair if they match on these columns.
_BLOCKING_KEY = ["home_region_id", "last_name"]
_COMPARISON_COLUMNS = ("first_name", "nickname", "mailbox", "mailbox_letters")
FEATURES = (
    *(
        f"{name}_{suffix}"
        for name in _COMPARISON_COLUMNS
        for suffix in ("similarity", "equal", "missing")
    ),
    "same_domain",
    "same_status",
)


def score_candidate_pairs(
    users: DataFrame, requests: DataFrame, model_path: str
) -> DataFrame:
    """Train on the candidate pairs outside the holdout set, save the model, and score all pairs.

    A pair's ``label`` is true if both users appear in the same resolved user merge request.
    """
    profiles = _build_user_profiles(users)
    request_members = members(
        check_requests(requests, {"users": users}, "user")
    ).select("request_id", "id")
    keyed_members = materialize(
        lookup_join(
            request_members, profiles.select("id", *_BLOCKING_KEY), "id", "inner"
        )
    )
    positive_pairs = self_join_pairs(
        keyed_members, ["request_id", *_BLOCKING_KEY], "id"
    ).selectExpr("id_a", "id_b", "true AS label")
    pairs = materialize(
        _build_pair_features(profiles)
        .join(positive_pairs.distinct(), ["id_a", "id_b"], "left")
        .withColumns({"label": isnotnull("label"), "held_out": is_held_out("id_a")})
    )
    model = train_model(pairs.where("NOT held_out"))
    model.save(model_path)
    return _with_score(model, pairs).select(
        "id_a", "id_b", "label", "held_out", "score"
    )


def score_with_saved_model(users: DataFrame, model_path: str) -> DataFrame:
    """Score candidate pairs of new users using a model saved by ``score_candidate_pairs``."""
    pairs = _build_pair_features(_build_user_profiles(users))
    return _with_score(PipelineModel.load(model_path), pairs).select(
        "id_a", "id_b", "score"
    )


def train_model(training_data: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the pair features. With fewer than two classes, use the smoothed base rate."""
    total_count, positive_count = training_data.selectExpr(
        "count(*)", "count_if(label)"
    ).first()
    if positive_count in (0, total_count):
        base_rate = (positive_count + 1) / (total_count + 2)
        return PipelineModel(
            [SQLTransformer(statement=f"SELECT *, {base_rate}D AS score FROM __THIS__")]
        )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    examples = assembler.transform(
        training_data.withColumn("target", col("label").cast("double"))
    )
    regression = LogisticRegression(
        labelCol="target", regParam=0.01, maxIter=20, tol=1e-4
    )
    return PipelineModel([assembler, regression.fit(examples)])


def _with_score(model: PipelineModel, pairs: DataFrame) -> DataFrame:
    scored = model.transform(pairs)
    return (
        scored
        if "score" in scored.columns
        else scored.withColumn("score", vector_to_array(col("probability"))[1])
    )


def _build_user_profiles(users: DataFrame) -> DataFrame:
    """Return each user's comparison columns, normalized once per user rather than once per pair."""
    mailbox = substring_index(folded("email"), "@", 1)
    profiles = users.select(
        "id",
        "home_region_id",
        "status",
        *[folded(name).alias(name) for name in ("last_name", "first_name", "nickname")],
        mailbox.alias("mailbox"),
        regexp_replace(mailbox, r"\P{L}", "").alias("mailbox_letters"),
        substring_index(folded("email"), "@", -1).alias("domain"),
    )
    return materialize(profiles.dropna(subset=_BLOCKING_KEY))


def _build_pair_features(profiles: DataFrame) -> DataFrame:
    def exact_match(name: str) -> Column:
        return expr(f"CAST({name}_a = {name}_b AS DOUBLE)")

    features = {
        "same_domain": exact_match("domain"),
        "same_status": exact_match("status"),
    }
    for name in _COMPARISON_COLUMNS:
        features[f"{name}_similarity"] = edit_similarity(f"{name}_a", f"{name}_b")
        features[f"{name}_equal"] = exact_match(name)
        features[f"{name}_missing"] = exact_match(name).isNull().cast("double")
    return (
        self_join_pairs(profiles, _BLOCKING_KEY, "id")
        .withColumns(features)
        .select("id_a", "id_b", *FEATURES)
        .fillna(0.0, FEATURES)
    )
