"""Exploratory data analysis jobs for the modelling tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.numeric import finite_columns, is_finite, ratio
from slopewise.operators import profile
from slopewise.operators.rounding import round_float_columns
from slopewise.sources.tables import MEASURES, read_table

PREVIEW_ROWS = 5


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape, columns and missing value counts of the two modelling input tables."""

    def compute_shape(table_name: str) -> DataFrame:
        shape = profile.shape(read_table(spark, data_dir, table_name))
        return shape.select(F.lit(table_name).alias("table_name"), "*")

    return compute_shape("people").union(compute_shape("patient_records"))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the five records with the lowest IDs."""
    preview_df = (
        _read_measurements(spark, data_dir).orderBy("record_id").limit(PREVIEW_ROWS)
    )
    return preview_df.select("record_id", *finite_columns(MEASURES))


def filter_and_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive lipid features for records with ``sex = 2`` and a finite, positive blood pressure."""
    records = _read_measurements(spark, data_dir)
    lipid_sum = F.col("s2") + F.col("s3")
    return (
        records.filter(is_finite("bp") & (F.col("bp") > 0) & (F.col("sex") == 2))
        .select("record_id", "bp", *finite_columns(["s1", "s2", "s3"]))
        .select(
            "record_id",
            "bp",
            lipid_sum.alias("lipid_sum"),
            F.abs(F.col("s1") - lipid_sum).alias("lipid_gap"),
            ratio("s1", "s3").alias("lipid_ratio"),
        )
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measurement's count, mean, standard deviation, min, max and exact quartiles."""
    return profile.describe(_read_measurements(spark, data_dir), MEASURES)


def describe_by_site_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-site summary statistics for each measurement, with approximate quartiles."""
    records = read_table(spark, data_dir, "patient_records", "site_id", *MEASURES)
    return profile.describe_groups(records, "site_id", MEASURES)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between measurements using pairwise-complete records."""
    return profile.compute_correlations(_read_measurements(spark, data_dir), MEASURES)


def rank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zero-based ranks by descending disease progression, with missing values last."""
    records = read_table(
        spark, data_dir, "patient_records", "record_id", "disease_progression"
    )
    return profile.rank_descending(
        records, "disease_progression", "record_id", "row_rank"
    )


def round_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round all measurements to three decimals for publication, using half-even rounding."""
    return round_float_columns(_read_measurements(spark, data_dir))


def _read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patient_records", "record_id", *MEASURES)
