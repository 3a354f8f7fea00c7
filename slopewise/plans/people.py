"""Feature engineering jobs for the raw people table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slopewise.features.encoding import Vocabulary
from slopewise.features.imputation import MedianImputer
from slopewise.features.scaling import StandardScaler
from slopewise.functions.numeric import ratio
from slopewise.operators import profile
from slopewise.plans import stages
from slopewise.plans.inputs import read_people_for_modelling
from slopewise.sources.tables import read_table
from slopewise.sources.workspace import Workspace


def export_people_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the people table to a CSV folder and return it as downstream jobs will read it."""
    return stages.export_people(
        read_table(spark, data_dir, "people"), Workspace(spark, output_dir)
    )


def build_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature table: scaled numeric columns, city indicators, a ratio and the target."""
    return stages.feature_table(
        read_people_for_modelling(spark, data_dir), Workspace(spark, output_dir)
    )


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and count of non-null incomes per city."""
    people = read_table(spark, data_dir, "people", "city", "income")
    return profile.compute_group_means(people, "city", "income")


def category_levels_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string column's cardinality to distinguish identifiers from categories."""
    columns = ["person_id", "city", "postcode", "remarks"]
    return profile.estimate_cardinality(
        read_table(spark, data_dir, "people", *columns), columns
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode city and postcode as their index in the sorted vocabulary, or -1 if not found."""
    people = read_table(spark, data_dir, "people", "person_id", "city", "postcode")
    for vocabulary in Vocabulary.learn(people, ["city", "postcode"]):
        people = vocabulary.with_code(people, f"{vocabulary.column}_code")
    return people.select(
        "person_id", "city", "city_code", "postcode", "postcode_code"
    ).fillna(-1)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-hot encoding on the labelled rows and apply it to all rows.

    City has low cardinality, so it is encoded as a string of binary digits. Postcode has high
    cardinality, so it is encoded sparsely as the active index and the vector width.
    """
    people = read_table(
        spark, data_dir, "people", "person_id", "city", "postcode", "purchased"
    )
    labelled = people.filter("purchased IS NOT NULL")
    city_vocab, postcode_vocab = Vocabulary.learn(labelled, ["city", "postcode"])
    encoded = postcode_vocab.with_code(
        city_vocab.with_code(people, "city_slot"), "postcode_slot"
    )
    return encoded.withColumn("city_flags", city_vocab.flags("city_slot")).selectExpr(
        "person_id",
        "city_flags",
        "postcode_slot",
        f"bigint({postcode_vocab.size}) AS postcode_width",
    )


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``income / (age + 1)`` from both the raw and the standardized values."""
    people = read_table(spark, data_dir, "people", "person_id", "age", "income")
    scaled = StandardScaler(inputCols=["age", "income"]).fit(people).transform(people)
    return scaled.select(
        "person_id",
        ratio("income", "age", offset=1).alias("raw_ratio"),
        ratio("income_scaled", "age_scaled", offset=1).alias("scaled_ratio"),
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages and incomes with the column's exact median."""
    people = read_table(spark, data_dir, "people", "person_id", "age", "income")
    return MedianImputer(inputCols=["age", "income"]).fit(people).transform(people)
