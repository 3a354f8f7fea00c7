"""DuckDB SQL equivalents of the jobs in :mod:`slopewise.plans.people`."""

from slopewise.plans.inputs_sql import format_each

_STANDARDIZED = """({0} - avg({0}) OVER ())
    / coalesce(nullif(stddev_pop({0}) OVER (), 0), 1) AS {0}_scaled"""
_SCALED = (
    f"scaled AS (SELECT *, {format_each(_STANDARDIZED, ['age', 'income'])} FROM people)"
)
_CITY_FLAGS = """coalesce((
    SELECT string_agg((level IS NOT DISTINCT FROM city)::INT::VARCHAR, '' ORDER BY level)
    FROM city_levels), '')"""


def _category_levels_sql(predicate: str) -> str:
    template = f"""{{0}}_levels AS (
        SELECT level, row_number() OVER (ORDER BY level) - 1 AS code
        FROM (SELECT DISTINCT {{0}} AS level FROM people WHERE {{0}} != '' AND {predicate}))"""
    return format_each(template, ["city", "postcode"])


_EMPTY_AS_NULL = format_each(
    "nullif({0}, '') AS {0}", ["person_id", "city", "postcode", "remarks"]
)

EXPORT_PEOPLE_CSV = f"SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM people"

BUILD_FEATURE_TABLE = f"""
    WITH {_SCALED}, {_category_levels_sql("true")}
    SELECT person_id, age_scaled, income_scaled, {_CITY_FLAGS} AS city_flags,
           income / nullif(age, 0) AS income_per_age, purchased AS target_purchased
    FROM scaled"""

GROUP_SUMMARY = """
    SELECT city, avg(income) AS mean_income, count(income) AS n_values
    FROM people WHERE city != '' GROUP BY city"""

CATEGORY_CODES = f"""
    WITH {_category_levels_sql("true")}
    SELECT person_id, city, coalesce(c.code, -1) AS city_code,
           postcode, coalesce(p.code, -1) AS postcode_code
    FROM people LEFT JOIN city_levels c ON c.level = city
    LEFT JOIN postcode_levels p ON p.level = postcode"""

ONE_HOT_ENCODE = f"""
    WITH {_category_levels_sql("purchased IS NOT NULL")}
    SELECT person_id, {_CITY_FLAGS} AS city_flags,
           (SELECT code FROM postcode_levels WHERE level = postcode) AS postcode_slot,
           (SELECT count(*) FROM postcode_levels) AS postcode_width
    FROM people"""

RATIO_FEATURES = f"""
    WITH {_SCALED}
    SELECT person_id, income / nullif(age + 1, 0) AS raw_ratio,
           income_scaled / nullif(age_scaled + 1, 0) AS scaled_ratio
    FROM scaled"""

IMPUTE_MEDIAN = """
    SELECT person_id, coalesce(age, median(age::DOUBLE) OVER ()) AS age,
           coalesce(income, median(income::DOUBLE) OVER ()) AS income,
           (age IS NULL)::BIGINT + (income IS NULL)::BIGINT AS n_filled
    FROM people"""
