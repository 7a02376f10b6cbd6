"""Every named table of the library as a function of (spark, data folder).

Each function reads the tables it needs from ``data_dir`` (see
``shoplens.plans.inputs``), composes operators and returns a DataFrame.
Most stay lazy; small intermediate tables that are read more than once
(comparisons with shares, the one-scan mart set) are checkpointed when the
function is called.  Jobs that store data (the clean store, marts, exports,
streams) write under a fresh run folder inside the shared folder named by
``spark.checkpoint.dir`` and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import carts, duplicates, funnel, insights, products, profile, retention, stage
from shoplens.operators.clean import merge_delivery
from shoplens.plans import jobs, marts, reports
from shoplens.plans.inputs import (
    CLEAN_EVENT_ARCHIVE,
    RAW_FEEDS,
    SEGMENT_GROUPS,
    SHOP_EVENTS,
    clean_events_of,
    raw_feed_paths,
    read_table,
    table_path,
)
from shoplens.session import run_folder
from shoplens.sources import raw


# ---------------------------------------------------------------- marts


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly platform activity, revenue and session funnel with conversion rates."""
    return marts.monthly_kpis(clean_events_of(spark, data_dir))


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily platform activity, revenue, funnel and rates, for trend charts."""
    return marts.daily_kpis(clean_events_of(spark, data_dir))


def monthly_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly performance per top-level category."""
    return marts.monthly_category_performance(clean_events_of(spark, data_dir))


def monthly_subcategory_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly performance per category and subcategory."""
    return marts.monthly_subcategory_performance(clean_events_of(spark, data_dir))


def monthly_smartphone_brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly performance per smartphone brand."""
    return marts.monthly_smartphone_brand_performance(clean_events_of(spark, data_dir))


def monthly_smartphone_price_band_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly performance per smartphone price band."""
    return marts.monthly_smartphone_price_band_performance(clean_events_of(spark, data_dir))


def monthly_smartphone_brand_price_band_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly performance per smartphone brand and price band."""
    return marts.monthly_smartphone_brand_price_band_performance(clean_events_of(spark, data_dir))


def category_mom_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """October against November 2019 per top-level category."""
    return marts.category_mom_diagnostics(monthly_category_performance(spark, data_dir))


def electronics_subcategory_mom_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """October against November 2019 per electronics subcategory, with revenue share."""
    return marts.electronics_subcategory_mom_diagnostics(monthly_subcategory_performance(spark, data_dir))


def smartphone_brand_mom_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """October against November 2019 per smartphone brand, with shares."""
    return marts.smartphone_brand_mom_diagnostics(monthly_smartphone_brand_performance(spark, data_dir))


def smartphone_price_band_mom_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """October against November 2019 per smartphone price band, with shares."""
    return marts.smartphone_price_band_mom_diagnostics(monthly_smartphone_price_band_performance(spark, data_dir))


def smartphone_brand_price_band_mom_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """October against November 2019 per smartphone brand and price band, with shares."""
    return marts.smartphone_brand_price_band_mom_diagnostics(
        monthly_smartphone_brand_price_band_performance(spark, data_dir)
    )


# ---------------------------------------------------------------- rankings


def revenue_leaders_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each top-level category ranked by November 2019 revenue."""
    return reports.revenue_leaders_at(category_mom_diagnostics(spark, data_dir), "category")


def growth_contributors_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each top-level category ranked by its October-to-November 2019 revenue change."""
    return reports.growth_contributors_at(category_mom_diagnostics(spark, data_dir), "category")


def conversion_declines_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each well-supported top-level category ranked by cart-to-purchase rate change, largest decline first."""
    return reports.conversion_declines_at(category_mom_diagnostics(spark, data_dir), "category")


def revenue_leaders_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each electronics subcategory ranked by November 2019 revenue."""
    return reports.revenue_leaders_at(electronics_subcategory_mom_diagnostics(spark, data_dir), "subcategory")


def growth_contributors_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each electronics subcategory ranked by its October-to-November 2019 revenue change."""
    return reports.growth_contributors_at(electronics_subcategory_mom_diagnostics(spark, data_dir), "subcategory")


def conversion_declines_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each well-supported electronics subcategory ranked by cart-to-purchase rate change, largest decline first."""
    return reports.conversion_declines_at(electronics_subcategory_mom_diagnostics(spark, data_dir), "subcategory")


def revenue_leaders_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each smartphone brand ranked by November 2019 revenue."""
    return reports.revenue_leaders_at(smartphone_brand_mom_diagnostics(spark, data_dir), "brand")


def growth_contributors_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each smartphone brand ranked by its October-to-November 2019 revenue change."""
    return reports.growth_contributors_at(smartphone_brand_mom_diagnostics(spark, data_dir), "brand")


def conversion_declines_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each well-supported smartphone brand ranked by cart-to-purchase rate change, largest decline first."""
    return reports.conversion_declines_at(smartphone_brand_mom_diagnostics(spark, data_dir), "brand")


def revenue_leaders_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each smartphone price band ranked by November 2019 revenue."""
    return reports.revenue_leaders_at(smartphone_price_band_mom_diagnostics(spark, data_dir), "price_band")


def growth_contributors_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each smartphone price band ranked by its October-to-November 2019 revenue change."""
    return reports.growth_contributors_at(smartphone_price_band_mom_diagnostics(spark, data_dir), "price_band")


def conversion_declines_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each well-supported smartphone price band ranked by cart-to-purchase rate change, largest decline first."""
    return reports.conversion_declines_at(smartphone_price_band_mom_diagnostics(spark, data_dir), "price_band")


def revenue_leaders_brand_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each smartphone brand and price band ranked by November 2019 revenue."""
    return reports.revenue_leaders_at(smartphone_brand_price_band_mom_diagnostics(spark, data_dir), "brand_price_band")


def growth_contributors_brand_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each smartphone brand and price band ranked by its October-to-November 2019 revenue change."""
    return reports.growth_contributors_at(smartphone_brand_price_band_mom_diagnostics(spark, data_dir), "brand_price_band")


def conversion_declines_brand_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each well-supported smartphone brand and price band ranked by cart-to-purchase rate change, largest decline first."""
    return reports.conversion_declines_at(smartphone_brand_price_band_mom_diagnostics(spark, data_dir), "brand_price_band")


# ---------------------------------------------------------------- reports


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, views, carts, purchases and revenue per day and hour of both feeds (batch backfill)."""
    return funnel.hourly_activity(clean_events_of(spark, data_dir))


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-by-month overview of the headline KPIs and session rates."""
    return reports.kpi_overview(monthly_kpis(spark, data_dir))


def kpi_growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline metrics of October and November 2019 with percent change."""
    return insights.kpi_growth_summary(monthly_kpis(spark, data_dir))


def funnel_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rates of October and November 2019 with change in points."""
    return insights.funnel_change_summary(monthly_kpis(spark, data_dir))


def subcategory_growth_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each electronics subcategory's share of the net electronics revenue change."""
    return reports.subcategory_growth_share(electronics_subcategory_mom_diagnostics(spark, data_dir))


def growth_concentration_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the positive category growth carried by the top 4 growing categories."""
    return insights.growth_concentration(category_mom_diagnostics(spark, data_dir), marts.CATEGORY_KEYS, 4, "positive")


def growth_concentration_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the net smartphone growth carried by the top 3 growing price bands."""
    return insights.growth_concentration(
        smartphone_price_band_mom_diagnostics(spark, data_dir), marts.PRICE_BAND_KEYS, 3, "net")


def growth_concentration_brand_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the net smartphone growth carried by the top 3 growing brand and band segments."""
    return insights.growth_concentration(
        smartphone_brand_price_band_mom_diagnostics(spark, data_dir), marts.BRAND_PRICE_BAND_KEYS, 3, "net")


def segment_group_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, change and shares of the named brand and price-band groups."""
    return reports.segment_group_rollup(
        read_table(spark, data_dir, SEGMENT_GROUPS),
        smartphone_brand_mom_diagnostics(spark, data_dir),
        smartphone_price_band_mom_diagnostics(spark, data_dir),
    )


def growth_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smartphone brand and band segments labelled by growth and conversion direction."""
    return reports.growth_risk_segments(smartphone_brand_price_band_mom_diagnostics(spark, data_dir))


def top_bands_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each smartphone brand's three fastest growing price bands."""
    return reports.top_bands_per_brand(smartphone_brand_price_band_mom_diagnostics(spark, data_dir))


def unknown_segment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and growth carried by events with a missing category or smartphone brand."""
    return reports.unknown_segment_impact(
        category_mom_diagnostics(spark, data_dir), smartphone_brand_mom_diagnostics(spark, data_dir))


def opportunity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smartphone brands by price bands, holding each segment's revenue change."""
    return reports.opportunity_matrix(smartphone_brand_price_band_mom_diagnostics(spark, data_dir))


def conversion_change_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smartphone brands by price bands, holding each segment's cart-to-purchase rate change."""
    return reports.opportunity_matrix(smartphone_brand_price_band_mom_diagnostics(spark, data_dir),
                                      "cart_to_purchase_rate_change_pp")


def conversion_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether conversion changed because carts moved between segments or because segments convert differently."""
    keys = {"category": "category_l1", "smartphone_brand": "brand", "smartphone_price_band": "price_band"}
    perf = marts.performance_marts(clean_events_of(spark, data_dir), [f"monthly_{level}_performance" for level in keys])
    return insights.conversion_mix_shift(
        {level.removeprefix("smartphone_"): (perf[f"monthly_{level}_performance"], key) for level, key in keys.items()})


def growth_driver_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest revenue-growth contributor at each drill-down level.

    The five performance tables it compares come from one scan of the events.
    """
    perf = marts.performance_marts(clean_events_of(spark, data_dir), [
        "monthly_category_performance", "monthly_subcategory_performance", "monthly_smartphone_brand_performance",
        "monthly_smartphone_price_band_performance", "monthly_smartphone_brand_price_band_performance"])
    return reports.growth_driver_path(
        marts.category_mom_diagnostics(perf["monthly_category_performance"]),
        marts.electronics_subcategory_mom_diagnostics(perf["monthly_subcategory_performance"]),
        marts.smartphone_brand_mom_diagnostics(perf["monthly_smartphone_brand_performance"]),
        marts.smartphone_price_band_mom_diagnostics(perf["monthly_smartphone_price_band_performance"]),
        marts.smartphone_brand_price_band_mom_diagnostics(perf["monthly_smartphone_brand_price_band_performance"]),
    )


# ---------------------------------------------------------------- history

DELIVERED_MONTHS = ["2019-10", "2019-11"]


def refreshed_store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean history after merging the new deliveries into the archive, computed lazily."""
    archive = read_table(spark, data_dir, CLEAN_EVENT_ARCHIVE)
    return merge_delivery(archive, clean_events_of(spark, data_dir), DELIVERED_MONTHS)


def history_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs and funnel over the whole clean history."""
    return marts.monthly_kpis(refreshed_store_rows(spark, data_dir))


def consecutive_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of revenue, purchases, users and conversion between consecutive months of the history."""
    return insights.consecutive_month_growth(history_monthly_kpis(spark, data_dir))


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity and revenue per month and user cohort over the whole clean history."""
    return retention.user_cohort_retention(refreshed_store_rows(spark, data_dir))


def product_cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carted, bought and abandoned sessions per month and product."""
    return carts.product_cart_abandonment(clean_events_of(spark, data_dir))


def delayed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts bought in their session, within a week after it, or never, per month and price band."""
    return carts.delayed_purchases(clean_events_of(spark, data_dir))


def product_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's price changes over the whole clean history, with its traffic at each price."""
    return products.product_price_periods(refreshed_store_rows(spark, data_dir))


def product_revenue_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's revenue change by units sold, price level and products that came or went."""
    return products.product_revenue_drivers(clean_events_of(spark, data_dir))


def duplicate_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and revenue per month with and without re-fired and re-sent events."""
    return duplicates.duplicate_event_impact([clean_events_of(spark, data_dir, (feed,)) for feed in RAW_FEEDS])


# ---------------------------------------------------------------- staging and profiles


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events with four category levels split from the path."""
    return stage.stage_events(clean_events_of(spark, data_dir))


def session_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's first view, cart and purchase time per month."""
    return funnel.session_steps(clean_events_of(spark, data_dir))


def event_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per month and type with each type's share of its month."""
    return profile.event_type_distribution(clean_events_of(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview of the clean events with exact distinct counts."""
    return profile.dataset_overview(clean_events_of(spark, data_dir))


def missingness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values of the optional clean columns."""
    return profile.missingness_summary(clean_events_of(spark, data_dir))


def purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, revenue and mean purchase price per month."""
    return profile.purchase_summary(clean_events_of(spark, data_dir))


def null_timestamp_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of clean events without a timestamp and whether that count is 0."""
    return profile.null_timestamp_check(clean_events_of(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, filled and missing counts of every clean column."""
    return profile.column_profile(clean_events_of(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five clean events, the same ones on every run."""
    return profile.sample_rows(clean_events_of(spark, data_dir), 5)


def _each_feed(spark: SparkSession, data_dir: str, build) -> DataFrame:
    parts = [build(read_table(spark, data_dir, feed), feed) for feed in RAW_FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def inspect_raw_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw feed and column: type, filled and missing counts, missing share and distinct values."""
    return _each_feed(spark, data_dir, profile.source_profile)


def field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of the usual analytics fields in each raw feed."""
    return _each_feed(spark, data_dir, profile.field_cardinality)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent values of the text and low-cardinality fields of each raw feed."""
    return _each_feed(spark, data_dir, profile.top_values)


def read_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 5,000 rows of the main raw feed, as delivered."""
    return raw.read_sample(spark, table_path(data_dir, SHOP_EVENTS), 5000)


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed files with their sizes in bytes and row counts."""
    return raw.source_inventory(spark, raw_feed_paths(data_dir))


# ---------------------------------------------------------------- estimates


def approx_dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overview of the clean events with estimated distinct counts."""
    return profile.dataset_overview(clean_events_of(spark, data_dir), approximate=True)


# ---------------------------------------------------------------- stored outputs


def _feed_paths(data_dir: str) -> dict[str, str]:
    return {feed: table_path(data_dir, feed) for feed in RAW_FEEDS}


def prepare_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean both raw feeds into a new month-partitioned store; return the stored rows."""
    out = run_folder(spark, "prepare_clean_events")
    return jobs.prepare_clean_events(spark, raw_feed_paths(data_dir), f"{out}/clean_events")


def fill_missing_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean both raw feeds into a store and store its events once more with missing brands and categories filled."""
    out = run_folder(spark, "fill_missing_attributes")
    jobs.prepare_clean_events(spark, raw_feed_paths(data_dir), f"{out}/clean_events")
    return jobs.fill_missing_attributes(spark, f"{out}/clean_events", f"{out}/filled_events")


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw feeds into a store, build the eleven marts from it, return their row counts."""
    out = run_folder(spark, "build_marts")
    jobs.prepare_clean_events(spark, raw_feed_paths(data_dir), f"{out}/clean_events")
    return jobs.build_marts(spark, f"{out}/clean_events", f"{out}/marts")


def export_dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts and export the seven dashboard files; return table, file and row count."""
    out = run_folder(spark, "export_dashboard_datasets")
    jobs.prepare_clean_events(spark, raw_feed_paths(data_dir), f"{out}/clean_events")
    jobs.build_marts(spark, f"{out}/clean_events", f"{out}/marts")
    return jobs.export_dashboard_datasets(spark, f"{out}/marts", f"{out}/exports")


def rejected_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows cleaning drops; count them per feed and reason."""
    out = run_folder(spark, "rejected_event_summary")
    return jobs.rejected_event_summary(spark, _feed_paths(data_dir), f"{out}/quarantine")


def profile_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw feeds into a store and profile it in one job."""
    out = run_folder(spark, "profile_clean_events")
    jobs.prepare_clean_events(spark, raw_feed_paths(data_dir), f"{out}/clean_events")
    return jobs.profile_clean_events(spark, f"{out}/clean_events", f"{out}/profile")


# ---------------------------------------------------------------- streaming


#: Bytes of files taken in by one batch: enough for every core to have work, however small the files are.
BATCH_BYTES = 1 << 30


def _drain(query) -> None:
    """Wait for an available-now query to process everything and stop; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
