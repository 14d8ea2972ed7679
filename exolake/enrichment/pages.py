"""Extract a planet's type from the description on its web page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exolake.functions.labels import UNKNOWN, is_success_status, type_from_description
from exolake.functions.markup import Selector, extract_text_column
from exolake.functions.times import month_label, utc_month
from exolake.sources.tables import read_table

# HTML selectors for the description on planet pages and the headline on article pages.
PLANET_DESCRIPTION_SELECTOR = Selector("div", "custom-field", "span")
ARTICLE_HEADLINE_SELECTOR = Selector("article", None, "h1")


def classify_pages(
    pages: DataFrame, selector: Selector = PLANET_DESCRIPTION_SELECTOR
) -> DataFrame:
    """Replace `html` with `description` and `planet_type`. Error responses are not parsed."""
    body = F.when(is_success_status(F.col("http_status")), F.col("html"))
    return (
        pages.withColumn("description", extract_text_column(body, selector))
        .withColumn("planet_type", type_from_description(F.col("description")))
        .drop("html")
    )


def measure_layout_drift(
    fetches: DataFrame, selector: Selector = PLANET_DESCRIPTION_SELECTOR
) -> DataFrame:
    """Compute the selector's miss rate by UTC month. A spike indicates a page layout change."""
    is_success = F.col("answered")
    has_description = F.col("described")
    has_type = F.col("typed")
    results = classify_pages(fetches, selector).select(
        "fetch_id",
        utc_month(F.col("fetched_at")).alias("fetch_month"),
        is_success_status(F.col("http_status")).alias("answered"),
        F.isnotnull("description").alias("described"),
        (F.col("planet_type") != UNKNOWN).alias("typed"),
    )
    return (
        results.distinct()
        .groupBy("fetch_month")
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(is_success).alias("answered"),
            F.count_if(is_success & ~has_description).alias("no_match"),
            F.count_if(has_description & ~has_type).alias("no_keyword"),
            F.count_if(has_type).alias("typed"),
        )
        .withColumn("fetch_month", month_label(F.col("fetch_month")))
        .withColumn("no_match_share", F.try_divide("no_match", "answered"))
    )


def page_type_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the description and planet type for each fetch in the crawl log."""
    classified = classify_pages(read_table(spark, data_dir, "catalog_pages"))
    # Deduplicate last to avoid shuffling the HTML bodies.
    return classified.select("fetch_id", "url", "description", "planet_type").distinct()


def page_text_by_selector(
    spark: SparkSession, data_dir: str, selector: Selector = ARTICLE_HEADLINE_SELECTOR
) -> DataFrame:
    """Extract the text matching `selector` from pages with a different layout, such as articles."""
    description = extract_text_column(F.col("html"), selector).alias("description")
    return read_table(spark, data_dir, "pages").select("page_id", description)


def page_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the description selector's monthly match statistics for the crawl log."""
    return measure_layout_drift(read_table(spark, data_dir, "catalog_pages"))
