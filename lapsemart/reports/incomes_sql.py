"""DuckDB SQL equivalents of the non-iterative income reports."""

from lapsemart.plans.cleaning_sql import (
    IMPUTED_CLIENTS,
    OBSERVED_INCOME,
    money_median_sql,
)

PROVINCE_MEDIANS = f"""
    SELECT *, if(province IS NOT NULL AND known_count >= 30, 'PROVINCE', 'NATIONAL') AS fill_source,
           if(fill_source = 'PROVINCE', province_median, national_median) AS fill_value
    FROM (
        SELECT province, count({OBSERVED_INCOME}) AS known_count,
               count(*) - known_count AS missing_count,
               {money_median_sql(OBSERVED_INCOME)} AS province_median,
               (SELECT {money_median_sql(OBSERVED_INCOME)} FROM dim_clients) AS national_median
        FROM dim_clients
        GROUP BY province
    )
"""

IMPUTATION_IMPACT = f"""
    SELECT province, count(*) AS client_count, count(*) FILTER (income_imputed) AS imputed_count,
           imputed_count / client_count AS imputed_share,
           avg({OBSERVED_INCOME})::DOUBLE AS mean_before, stddev_pop({OBSERVED_INCOME}) AS stddev_before,
           avg(income)::DOUBLE AS mean_after, stddev_pop(income) AS stddev_after
    FROM ({IMPUTED_CLIENTS})
    GROUP BY province
"""
