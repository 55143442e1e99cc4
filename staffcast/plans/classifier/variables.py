"""Variable treatment steps: impute, encode, score and select the classifier's predictors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from staffcast.functions.text import string_literal
from staffcast.models.treatment import (
    SCORE_SCHEMA,
    Treatment,
    fit_cross_frame,
    fit_treatment,
    recommended_variables,
    score_variables,
)
from staffcast.operators.splits import random_fold
from staffcast.plans.classifier.training import ROW_KEYS, labelled_providers
from staffcast.plans.intake.productivity import MEASURES
from staffcast.sources.scratch import new_scratch_path
from staffcast.sources.tables import Inputs, literal_table, write_table
from staffcast.study import DEFAULT_STUDY, KEYS, Study

CATEGORICAL_PREDICTOR = "provider_type"
PREDICTORS = (CATEGORICAL_PREDICTOR, *MEASURES)
MISSING_FLAGS = tuple(f"{measure}_is_bad" for measure in MEASURES)
ENCODING_FOLDS = 5


def get_predictors(study: Study) -> list[str]:
    return list(dict.fromkeys([*PREDICTORS, *study.further_predictors]))


def treat_predictors(
    df: DataFrame, predictors: Sequence[str]
) -> tuple[Treatment, DataFrame]:
    """Fit a treatment and return it with the out-of-fold encoded rows (the cross frame).

    Folds are grouped by month, so all of a month's rows and labels stay in one fold. Numeric
    columns are treated as measures and all other columns as categorical.
    """
    numeric = [
        name for name in predictors if isinstance(df.schema[name].dataType, NumericType)
    ]
    categorical = [name for name in predictors if name not in numeric]
    return fit_cross_frame(
        df, numeric, categorical, "target", F.col("post_pd") % ENCODING_FOLDS
    )


def split_by_time(df: DataFrame, study: Study) -> tuple[DataFrame, DataFrame]:
    is_train = F.col("post_pd") < study.holdout_from
    return df.filter(is_train), df.filter(~is_train)


def treat_numeric(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Mean-impute missing measures in the training rows and add missing-value flags."""
    labelled = labelled_providers(spark, data, study)
    encoded = fit_treatment(labelled, MEASURES, [], "target").encode(labelled)
    return encoded.selectExpr(*ROW_KEYS, *MEASURES, *MISSING_FLAGS)


def treat_indicators(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """One-hot encode the frequent provider types for each training row, in long format."""
    labelled = labelled_providers(spark, data, study)
    indicators = fit_treatment(
        labelled, [], [CATEGORICAL_PREDICTOR], "target"
    ).indicators(CATEGORICAL_PREDICTOR)
    structs_sql = ", ".join(
        f"struct({string_literal(name)}, {sql})" for name, _, sql in indicators
    )
    array_sql = (
        f"CAST(array({structs_sql}) AS array<struct<variable string, value int>>)"
    )
    return labelled.selectExpr(*ROW_KEYS, CATEGORICAL_PREDICTOR, f"inline({array_sql})")


def treat_level_codes(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the frequency encoding and smoothed log-odds encoding of each provider type."""
    labelled = labelled_providers(spark, data, study)
    return (
        fit_treatment(labelled, [], [CATEGORICAL_PREDICTOR], "target")
        .levels[CATEGORICAL_PREDICTOR]
        .frame
    )


def treat_cross_frame(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each training row's logit encoding out of fold to prevent label leakage."""
    labelled = labelled_providers(spark, data, study)
    fold = random_fold(KEYS, study.seed, ENCODING_FOLDS)
    _, encoded = fit_cross_frame(labelled, [], [CATEGORICAL_PREDICTOR], "target", fold)
    logit_code_sql = f"{CATEGORICAL_PREDICTOR}_logit_code AS logit_code"
    return encoded.selectExpr(
        *ROW_KEYS, CATEGORICAL_PREDICTOR, "target", "fold", logit_code_sql
    )


def treat_score_frame(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each derived variable's correlation with the label and whether it is recommended."""
    labelled = labelled_providers(spark, data, study)
    treatment, encoded = treat_predictors(labelled, get_predictors(study))
    scores = score_variables(encoded, treatment.variables, "target")
    return literal_table(spark, scores, SCORE_SCHEMA)


def treat_apply(
    spark: SparkSession,
    data: Inputs,
    study: Study = DEFAULT_STUDY,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit the treatment on the training months, save and reload it, then encode the holdout."""
    path = f"{output_dir or new_scratch_path(spark, 'treatment')}/treatment"
    train, holdout = split_by_time(labelled_providers(spark, data, study), study)
    fit_treatment(train, MEASURES, [CATEGORICAL_PREDICTOR], "target").save(spark, path)

    treatment = Treatment.load(spark, path)
    indicator_names = [
        F.when(F.expr(sql) == 1, name)
        for name, _, sql in treatment.indicators(CATEGORICAL_PREDICTOR)
    ]
    code_exprs = [
        f"{CATEGORICAL_PREDICTOR}_{code} AS {code}"
        for code in ("prevalence_code", "logit_code")
    ]
    return (
        treatment.encode(holdout)
        .selectExpr(*ROW_KEYS, *PREDICTORS, *MISSING_FLAGS, *code_exprs)
        .withColumn(
            "indicator", F.coalesce(*indicator_names, F.lit(None).cast("string"))
        )
    )


def build_recommended_matrix(
    spark: SparkSession, data: Inputs, study: Study = DEFAULT_STUDY
) -> tuple[DataFrame, list[str]]:
    """Return MLlib feature vectors for the holdout rows, along with the feature names.

    Features are selected using the training months only.
    """
    train, holdout = split_by_time(labelled_providers(spark, data, study), study)
    treatment, encoded = treat_predictors(train, get_predictors(study))
    selected = sorted(recommended_variables(encoded, treatment.variables, "target"))

    columns = {
        f"_variable_{i}": F.expr(variable.sql) for i, variable in enumerate(selected)
    }
    assembler = VectorAssembler(inputCols=list(columns), outputCol="features")
    matrix = assembler.transform(treatment.encode(holdout).withColumns(columns))
    return matrix.select(*ROW_KEYS, "features"), [
        variable.name for variable in selected
    ]


def assemble_recommended(
    spark: SparkSession,
    data: Inputs,
    study: Study = DEFAULT_STUDY,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the non-zero entries of the holdout matrix of recommended variables.

    Writes the feature vectors to `matrix` and their variable names to `matrix_columns`.
    """
    output_dir = output_dir or new_scratch_path(spark, "matrix")
    matrix, feature_names = build_recommended_matrix(spark, data, study)
    matrix_columns = literal_table(
        spark, enumerate(feature_names), "column_no int, variable string"
    )
    write_table(matrix_columns, f"{output_dir}/matrix_columns")
    entries = F.posexplode(vector_to_array(F.col("features"))).alias(
        "column_no", "value"
    )
    return (
        write_table(matrix, f"{output_dir}/matrix")
        .select(*ROW_KEYS, entries)
        .filter("value != 0")
        .withColumn(
            "variable", F.get(F.lit(feature_names).cast("array<string>"), "column_no")
        )
        .select(*ROW_KEYS, "column_no", "variable", "value")
    )
