"""Preprocessing jobs that split, scale, impute and assemble data for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.evaluation.diagnostics import compute_fold_mean_shifts
from slopewise.evaluation.limits import count_train_test_overlap
from slopewise.features.imputation import MedianImputer
from slopewise.features.roles import ColumnRoles
from slopewise.functions.numeric import finite_columns
from slopewise.operators import splits
from slopewise.operators.joins import outer_join_blocks
from slopewise.operators.outcomes import current_outcomes
from slopewise.plans.inputs import (
    read_distinct_requests,
    read_outcome_reports,
    load_patient_study,
)
from slopewise.sources.tables import FEATURES, MEASURES, TARGET, read_table

MEDIAN_RANK_ERROR = 0.001


def features_and_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key, numeric features and target of the complete rows used for modelling."""
    records = read_table(spark, data_dir, "patient_records")
    roles = ColumnRoles.infer(
        records, "record_id", TARGET, ignore=["patient_id", "site_id"]
    )
    complete_records = roles.complete_rows(records).select(roles.key, *roles.measures)
    return complete_records.withColumnRenamed(TARGET, f"target_{TARGET}")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 20% of all records, rounded up, to the test set and the rest to training."""
    records = read_table(spark, data_dir, "patient_records", "record_id")
    return splits.exact_split(records, "record_id").labelled()


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test rows whose patient or exact measurements also appear in the training set."""
    holdout = load_patient_study(spark, data_dir, "patient_id").holdout

    def count_leaked_rows(overlap_type: str, *columns: str) -> DataFrame:
        return count_train_test_overlap(holdout, columns).select(
            F.lit(overlap_type).alias("shared"), "*"
        )

    return count_leaked_rows("patient", "patient_id").union(
        count_leaked_rows("measurements", *MEASURES)
    )


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all records, in id order, to five contiguous folds of nearly equal size."""
    records = read_table(spark, data_dir, "patient_records", "record_id")
    return splits.contiguous_folds(records, "record_id").rows


def patient_grouped_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign shuffled folds grouped by patient, so that no patient is in both train and test."""
    records = read_table(spark, data_dir, "patient_records", "record_id", "patient_id")
    return splits.assign_grouped_folds(records, "patient_id", "record_id").rows


def fold_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fold's means with the rest to detect imbalance, which makes scores unstable."""
    study = load_patient_study(spark, data_dir)
    return compute_fold_mean_shifts(study.folds, study.roles.measures)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaler on the training set only and apply it to both the training and test sets."""
    study = load_patient_study(spark, data_dir)
    scaler = study.fit_scaler()
    scaled = scaler.transform(study.holdout.labelled())
    return scaled.select("record_id", "split", *scaler.output_columns)


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute all missing features with approximate medians (relative rank error up to 0.001)."""
    records = read_table(spark, data_dir, "patient_records", "record_id", *FEATURES)
    imputer = MedianImputer(inputCols=list(FEATURES), rankError=MEDIAN_RANK_ERROR)
    return imputer.fit(records).transform(records)


def concat_feature_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer join request features and outcomes on ``request_id`` to build a retraining table."""
    requests = read_distinct_requests(spark, data_dir)
    outcomes = current_outcomes(read_outcome_reports(spark, data_dir))
    blocks = {
        "features": requests.select("request_id", *finite_columns(FEATURES)),
        "target": outcomes.selectExpr("request_id", f"observed AS {TARGET}"),
    }
    joined = outer_join_blocks(blocks, "request_id", found_in="blocks")
    return joined.withColumn(
        "blocks", F.expr("if(size(blocks) = 2, 'both', blocks[0])")
    )
