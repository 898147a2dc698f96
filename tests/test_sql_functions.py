"""The SQL table functions return what the Python table functions return."""

from fieldkpi.operators import routines
from fieldkpi.plans.sql_functions import register_sql_functions
from fieldkpi.plans.star import load_clean_star
from tests.support import sf_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sql_table_functions_match_operators(spark):
    star = load_clean_star(spark, sf_dir("sf0.01"))
    register_sql_functions(spark, star)
    region = star.dim_region.orderBy("region_id").first().region_id
    assert _rows(spark.sql("SELECT * FROM fn_top_doctors(NULL, 20)")) == _rows(routines.top_doctors(star, None, 20))
    assert _rows(spark.sql(f"SELECT * FROM fn_top_doctors({region}, 5)")) == _rows(
        routines.top_doctors(star, region, 5))
    assert _rows(spark.sql("SELECT * FROM fn_top_hospitals(20)")) == _rows(routines.top_hospitals(star, 20))
    assert _rows(spark.sql("SELECT * FROM fn_underserved_territories(20)")) == _rows(
        routines.underserved_territories(star, 20))
