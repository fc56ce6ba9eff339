"""End-to-end jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

These compose the operators into the dashboard's and the preparation
pipeline's jobs. Inputs are the raw domain tables of ``data_dir``; derived
inputs (the countries table, the clean conflicts, reconciled trade, clean
spending) are computed from them by the same jobs a user runs. Jobs that
store a table write it under ``<spark.checkpoint.dir>/disputelens/tables``
and return what was written.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from disputelens.operators import cleaning, conflicts, crosswalk
from disputelens.schemas import ALLIANCE_YEARS, CONFLICTS, COUNTRIES, DISPUTE_DYADS, TRADE_FLOWS
from disputelens.session import stable_dir
from disputelens.sources import csv_scan, csv_sink, csv_to_parquet, parquet_sink, read_table


def table_path(spark: SparkSession, name: str, source: str) -> str:
    """Where a job stores what it makes of ``source``: the same folder in every session."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{stable_dir(spark)}/disputelens/tables/{name}-{tag}"


# ---------------------------------------------------------------- derived inputs


def load_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The countries table: the state list with a country code from the lookups."""
    state_codes = read_table(spark, data_dir, "state_codes")
    mapping = read_table(spark, data_dir, "iso_mapping")
    overrides = read_table(spark, data_dir, "iso_overrides")
    return crosswalk.build_countries(state_codes, mapping, overrides)


def load_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``iso3`` (or null) per listed state code, resolved in a single aggregate."""
    state_codes = read_table(spark, data_dir, "state_codes")
    mapping = read_table(spark, data_dir, "iso_mapping")
    overrides = read_table(spark, data_dir, "iso_overrides")
    return crosswalk.resolve_codes(state_codes, mapping, overrides)


def load_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean conflicts table derived from the raw disputes of ``data_dir``."""
    raw = read_table(spark, data_dir, "dispute_dyads")
    return cleaning.clean_conflicts(raw, load_code_lookup(spark, data_dir), unique=True)


# ---------------------------------------------------------------- preparation


def build_countries(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Add ``iso3`` to every state-list row and store the table as CSV (``NA`` for missing)."""
    out = out or table_path(spark, "countries_csv", data_dir)
    csv_sink(load_countries(spark, data_dir), out)
    return csv_scan(spark, out, schema=COUNTRIES)


def clean_conflicts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean the raw disputes and store the 14-column conflicts table as Parquet."""
    out = out or table_path(spark, "conflicts", data_dir)
    parquet_sink(load_conflicts(spark, data_dir), out)
    return spark.read.schema(CONFLICTS).parquet(out)


def import_source_files(spark: SparkSession, folder: str, sep: str = ",", out: str | None = None) -> DataFrame:
    """Load the original text files, clean the disputes and store conflicts, trade and alliances as Parquet.

    ``folder`` holds ``dispute_dyads.csv``, ``trade_flows.csv``,
    ``alliance_years.csv`` and ``countries.csv`` (state codes with ``iso3``),
    each a file or a folder of files, with a header row, fields in quotes where
    needed, and ``NA`` or nothing for a missing value. Columns are found by
    name. A missing column or a malformed row stops the job. Earlier
    output is replaced, so a rerun after a stop leaves one complete copy.
    Returns the conflicts as stored.
    """
    folder, out = folder.rstrip("/"), out or table_path(spark, "imported", folder)

    def scan(name: str, schema: StructType) -> DataFrame:
        path = f"{folder}/{name}.csv"
        return csv_scan(spark, path, schema, sep, strict=True, multiline=True, blank_is_missing=True)

    codes = scan("countries", COUNTRIES).select("CCode", "iso3").where("CCode is not null")
    codes = crosswalk.dedupe_by_key(codes, ["CCode"])
    disputes = scan("dispute_dyads", DISPUTE_DYADS)
    parquet_sink(cleaning.clean_conflicts(disputes, codes, unique=True), f"{out}/conflicts")
    for name, schema in (("trade_flows", TRADE_FLOWS), ("alliance_years", ALLIANCE_YEARS)):
        csv_to_parquet(spark, f"{folder}/{name}.csv", f"{out}/{name}", schema, sep, multiline=True)
    return spark.read.schema(CONFLICTS).parquet(f"{out}/conflicts")


def refresh_dashboard_data(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store every table the dashboard loads and report rows, columns and years of each as stored.

    Countries go to CSV (``NA`` for a missing code); conflicts, trade and
    alliances to Parquet. Each table replaces its earlier output, so a run
    after a stop leaves one complete copy.
    """
    from pyspark.sql import functions as F

    out = out or table_path(spark, "dashboard", data_dir)
    stored = {
        "countries": (build_countries(spark, data_dir, f"{out}/countries"), None),
        "conflicts": (clean_conflicts(spark, data_dir, f"{out}/conflicts"), "Year"),
        "trade": (convert_trade(spark, data_dir, f"{out}/trade"), "year"),
        "alliances": (convert_alliances(spark, data_dir, f"{out}/alliances"), "year"),
    }
    reports = [
        table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.lit(len(table.columns)).alias("n_columns"),
            F.min(year or F.lit(None).cast("int")).alias("first_year"),
            F.max(year or F.lit(None).cast("int")).alias("last_year"),
        )
        for name, (table, year) in stored.items()
    ]
    return reduce(DataFrame.unionByName, reports)


# ---------------------------------------------------------------- dashboard


def conflict_involvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct conflicts per state on either side, with the log scale of the map."""
    return conflicts.conflict_involvement(load_conflicts(spark, data_dir))


def approx_conflict_involvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct conflicts per state, for very large tables."""
    return conflicts.approx_conflict_involvement(load_conflicts(spark, data_dir))


def overview_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures with the state count over side A."""
    return conflicts.overview_metrics(load_conflicts(spark, data_dir), sides="a")


def overview_metrics_both_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures with the state count over both sides."""
    return conflicts.overview_metrics(load_conflicts(spark, data_dir), sides="both")


def year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest row year."""
    return conflicts.year_bounds(load_conflicts(spark, data_dir))


def state_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side-A states a user can pick."""
    return conflicts.state_options(load_conflicts(spark, data_dir))


def conflict_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conflicts a user can open, with their first year."""
    return conflicts.conflict_options(load_conflicts(spark, data_dir))


def conflict_search(spark: SparkSession, data_dir: str, states=None, lo: int = 1900, hi: int = 1950) -> DataFrame:
    """Rows of chosen side-A states within a year range (default: busiest state, 1900-1950)."""
    return conflicts.conflict_search(load_conflicts(spark, data_dir), states, lo, hi, sides="a")


def conflict_search_both_sides(
    spark: SparkSession, data_dir: str, states=None, lo: int = 1900, hi: int = 1950
) -> DataFrame:
    """Rows of chosen states on either side within a year range."""
    return conflicts.conflict_search(load_conflicts(spark, data_dir), states, lo, hi, sides="both")


def export_slice(
    spark: SparkSession, data_dir: str, states=None, lo: int = 1900, hi: int = 1950, out: str | None = None
) -> DataFrame:
    """Store the searched slice as CSV with a header and ``NA`` for missing values."""
    out = out or table_path(spark, "export_slice", data_dir)
    csv_sink(conflicts.conflict_search(load_conflicts(spark, data_dir), states, lo, hi), out)
    return csv_scan(spark, out, schema=CONFLICTS)


def conflict_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of every conflict from its latest row, with peak fatality."""
    return conflicts.conflict_detail(load_conflicts(spark, data_dir))


def conflict_timeline(spark: SparkSession, data_dir: str, conflict_id: int | None = None) -> DataFrame:
    """Numbered rows of one conflict (default: the one with the most rows)."""
    return conflicts.conflict_timeline(load_conflicts(spark, data_dir), conflict_id)


def filter_expression(
    spark: SparkSession, data_dir: str, predicate: str = "Year >= 1990 AND Fatality_Level >= 3"
) -> DataFrame:
    """Conflict rows satisfying a SQL predicate."""
    return conflicts.filter_expression(load_conflicts(spark, data_dir), predicate)


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conflict rows with readable labels."""
    return conflicts.label_conflicts(load_conflicts(spark, data_dir))


def state_year_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct conflicts per state and year."""
    return conflicts.state_year_conflicts(load_conflicts(spark, data_dir))


def dyad_conflict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct conflicts per unordered pair of states."""
    return conflicts.dyad_conflict_counts(load_conflicts(spark, data_dir))


def conflict_belligerents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who fought in each conflict, in which role, when and against how many."""
    return conflicts.conflict_belligerents(load_conflicts(spark, data_dir))


# ---------------------------------------------------------------- data quality


def unmapped_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes in raw disputes without a country code."""
    raw = read_table(spark, data_dir, "dispute_dyads")
    return cleaning.unmapped_state_codes(raw, load_code_lookup(spark, data_dir), unique=True)


def dropped_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept and dropped by cleaning, by first reason."""
    raw = read_table(spark, data_dir, "dispute_dyads")
    return cleaning.dropped_rows_report(raw, load_code_lookup(spark, data_dir), unique=True)


def quarantine_invalid_disputes(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store raw rows with unlabelled codes and return them; the others are cleaned and stored beside them."""
    out = out or table_path(spark, "quarantined_disputes", data_dir)
    passed, invalid = cleaning.split_quarantine(read_table(spark, data_dir, "dispute_dyads"))
    parquet_sink(invalid, out)
    parquet_sink(cleaning.clean_conflicts(passed, load_code_lookup(spark, data_dir), unique=True), f"{out}_passed")
    return spark.read.parquet(out)


def merged_codes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country codes shared by several state codes."""
    return crosswalk.merged_codes_report(load_countries(spark, data_dir))


def latest_dispute_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest revision of every raw dispute row."""
    return cleaning.latest_dispute_revisions(read_table(spark, data_dir, "dispute_dyads"))


def dispute_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that a later data release changed, before and after."""
    return cleaning.dispute_release_changes(read_table(spark, data_dir, "dispute_dyads"))


# ---------------------------------------------------------------- incremental


def merge_dispute_release(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge the raw disputes release by release into the store and return the current conflicts."""
    from disputelens.streaming.ingest import merge_releases

    raw = read_table(spark, data_dir, "dispute_dyads")
    store = store or table_path(spark, "dispute_releases", data_dir)
    return merge_releases(spark, raw, store, load_code_lookup(spark, data_dir), unique=True)


def stream_dispute_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stream the raw dispute files into the store until caught up, and return the current conflicts."""
    from disputelens.streaming.ingest import current_conflicts, dispute_store, start_dispute_ingest

    store = store or table_path(spark, "dispute_stream", data_dir)
    base = data_dir.rstrip("/")
    query = start_dispute_ingest(
        spark, f"{base}/dispute_dyads*.parquet", store, f"{store}/_checkpoint", base_path=base, available_now=True
    )
    query.awaitTermination()
    return current_conflicts(dispute_store(spark, store), load_code_lookup(spark, data_dir), unique=True)


def stream_involvement_counts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Store the clean conflicts, stream them into per-state counts, and return the counts."""
    from disputelens.streaming.ingest import read_involvement, start_involvement_stream

    work = work or table_path(spark, "involvement_stream", data_dir)
    source = f"{work}/conflicts"
    parquet_sink(load_conflicts(spark, data_dir), source)
    query = start_involvement_stream(spark, source, f"{work}/counts", f"{work}/_checkpoint", available_now=True)
    query.awaitTermination()
    return read_involvement(spark, f"{work}/counts")


# ---------------------------------------------------------------- trade and spending


def load_reconciled_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciled trade: one figure per unordered pair of states and year."""
    from disputelens.operators.trade import trade_latest_reports

    return trade_latest_reports(read_table(spark, data_dir, "trade_flows"))


def load_clean_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Military spending with normalised codes, one row per country and year."""
    from disputelens.operators.spending import clean_military_spending

    return clean_military_spending(read_table(spark, data_dir, "military_spending"))


def load_iso_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """State code to country code, for codes that have one."""
    from pyspark.sql import functions as F

    return load_code_lookup(spark, data_dir).where(F.col("iso3").isNotNull())


def trade_latest_reports(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Upsert the trade reports into the reconciled trade table and return it."""
    from disputelens.operators.trade import TRADE_KEY, oriented_reports
    from disputelens.streaming.store import RevisionStore
    from pyspark.sql import functions as F

    store = store or table_path(spark, "trade_reconciled", data_dir)
    columns = [*TRADE_KEY, "imports_lo", "imports_hi", "reported_at"]
    reports = oriented_reports(read_table(spark, data_dir, "trade_flows")).select(*columns)
    order = [F.col("reported_at"), F.col("imports_lo"), F.col("imports_hi")]
    table = RevisionStore(spark, store, TRADE_KEY, order, reports.schema)
    table.merge(reports)
    return table.read()


def fill_trade_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly imports between every two states, with missing years interpolated and marked."""
    from disputelens.operators.trade import fill_trade_gaps as fill

    return fill(load_reconciled_trade(spark, data_dir))


def profile_deliveries(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Add the trade reports to a stored profile, one delivery per year of reporting, and return the profile."""
    from pyspark.sql import functions as F

    from disputelens.streaming.profiles import add_deliveries, current_profile

    store = store or table_path(spark, "trade_profile", data_dir)
    year = F.year(F.to_utc_timestamp("reported_at", F.current_timezone()))
    add_deliveries(read_table(spark, data_dir, "trade_flows"), ["year", "flow1", "flow2"], year, store)
    return current_profile(spark, store)


def trade_state_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imports, exports and partner count per state and year."""
    from disputelens.operators.trade import trade_state_year_totals as totals

    return totals(load_reconciled_trade(spark, data_dir))


def clean_military_spending(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the cleaned spending table and return it."""
    out = out or table_path(spark, "military_spending_clean", data_dir)
    parquet_sink(load_clean_spending(spark, data_dir), out)
    return spark.read.parquet(out)


def convert_trade(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Copy the trade table to Parquet unchanged."""
    out = out or table_path(spark, "trade", data_dir)
    parquet_sink(read_table(spark, data_dir, "trade_flows"), out)
    return spark.read.parquet(out)


def convert_alliances(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Copy the alliance table to Parquet unchanged."""
    out = out or table_path(spark, "alliances", data_dir)
    parquet_sink(read_table(spark, data_dir, "alliance_years"), out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- cross-source analyses


def state_trade_and_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's yearly trade and conflict count."""
    from disputelens.operators import combined

    return combined.state_trade_and_conflicts(
        load_reconciled_trade(spark, data_dir), load_conflicts(spark, data_dir), load_iso_codes(spark, data_dir)
    )


def conflicts_and_spending_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active conflicts and world spending per year."""
    from disputelens.operators import combined

    return combined.conflicts_and_spending_per_year(load_conflicts(spark, data_dir), load_clean_spending(spark, data_dir))


def conflict_participant_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each participant's spending in each conflict year."""
    from disputelens.operators import combined

    return combined.conflict_participant_spending(load_conflicts(spark, data_dir), load_clean_spending(spark, data_dir))


def spending_trade_war_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of spending and trade, in and out of conflict."""
    from disputelens.operators import combined

    view = state_trade_and_conflicts(spark, data_dir)
    return combined.spending_trade_war_correlation(view, load_clean_spending(spark, data_dir))


def dyad_trade_spending_in_conflict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual trade and both budgets of every conflict pair per year."""
    from disputelens.operators import combined

    return combined.dyad_trade_spending_in_conflict(
        load_conflicts(spark, data_dir),
        load_reconciled_trade(spark, data_dir),
        load_clean_spending(spark, data_dir),
        load_iso_codes(spark, data_dir),
    )


def source_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years without trade or spending data within each source's span."""
    from disputelens.operators import combined

    return combined.source_year_coverage(
        load_reconciled_trade(spark, data_dir), load_clean_spending(spark, data_dir), load_iso_codes(spark, data_dir)
    )


def common_years_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years covered by conflicts, trade and spending."""
    from disputelens.operators import combined

    return combined.common_years_all_sources(
        load_conflicts(spark, data_dir), load_reconciled_trade(spark, data_dir), load_clean_spending(spark, data_dir)
    )


def common_state_codes_across_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries present in all three sources."""
    from disputelens.operators import combined

    return combined.common_state_codes_across_sources(
        load_conflicts(spark, data_dir),
        load_reconciled_trade(spark, data_dir),
        load_clean_spending(spark, data_dir),
        load_iso_codes(spark, data_dir),
    )


def trade_dependence_vs_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of prior mutual trade and conflict duration."""
    from disputelens.operators import combined

    return combined.trade_dependence_vs_duration(
        load_conflicts(spark, data_dir), load_reconciled_trade(spark, data_dir), load_iso_codes(spark, data_dir)
    )


def duration_trade_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of duration in log prior trade."""
    from disputelens.operators import combined

    return combined.duration_trade_fit(
        load_conflicts(spark, data_dir), load_reconciled_trade(spark, data_dir), load_iso_codes(spark, data_dir)
    )


def conflict_phase_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade and spending of conflict pairs before, during and after each conflict."""
    from disputelens.operators import combined

    return combined.conflict_phase_trade(
        load_conflicts(spark, data_dir),
        load_reconciled_trade(spark, data_dir),
        load_clean_spending(spark, data_dir),
        load_iso_codes(spark, data_dir),
    )


def conflict_party_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conflict party's own trade and spending before, during and after the conflict."""
    from disputelens.operators import combined

    return combined.conflict_party_phases(
        load_conflicts(spark, data_dir), state_trade_and_conflicts(spark, data_dir), load_clean_spending(spark, data_dir)
    )


def country_spending_trade_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each country's military spending moved with its trade over the years."""
    from disputelens.operators import combined

    return combined.country_spending_trade_correlation(
        state_trade_and_conflicts(spark, data_dir), load_clean_spending(spark, data_dir)
    )


def trade_partner_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trading partner's share in a country's trade per year."""
    from disputelens.operators import combined

    return combined.trade_partner_shares(load_reconciled_trade(spark, data_dir), load_iso_codes(spark, data_dir))


def trade_network_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each country is in every year's trade network."""
    from disputelens.operators import centrality

    return centrality.trade_network_centrality(trade_partner_shares(spark, data_dir))


def spending_precedents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier courses of spending most like each country's current one, and the conflicts that followed."""
    from disputelens.operators import precedents

    return precedents.spending_precedents(load_clean_spending(spark, data_dir), load_conflicts(spark, data_dir))


def dyad_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade, spending, alliance, conflicts and years of peace of every two countries by year."""
    from disputelens.operators import panel

    return panel.dyad_year_panel(
        load_conflicts(spark, data_dir),
        load_reconciled_trade(spark, data_dir),
        read_table(spark, data_dir, "alliance_years"),
        load_clean_spending(spark, data_dir),
        load_iso_codes(spark, data_dir),
    )


def military_buildups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country's runs of rising military spending, ranked by growth."""
    from disputelens.operators import spending

    return spending.military_buildups(load_clean_spending(spark, data_dir))


def partners_and_enemies_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five largest trading partners and five most frequent opponents per country and decade."""
    from disputelens.operators import combined

    return combined.partners_and_enemies_by_decade(
        load_conflicts(spark, data_dir), load_reconciled_trade(spark, data_dir), load_iso_codes(spark, data_dir)
    )


def relation_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed links between countries per year."""
    from disputelens.operators import combined

    return combined.relation_edges(
        load_conflicts(spark, data_dir),
        load_reconciled_trade(spark, data_dir),
        read_table(spark, data_dir, "alliance_years"),
        load_iso_codes(spark, data_dir),
    )


def country_year_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conflicts, trade, spending and pacts of every country in every year."""
    from disputelens.operators import combined

    return combined.country_year_view(
        load_conflicts(spark, data_dir),
        load_reconciled_trade(spark, data_dir),
        load_clean_spending(spark, data_dir),
        read_table(spark, data_dir, "alliance_years"),
        load_iso_codes(spark, data_dir),
    )


# ---------------------------------------------------------------- alliances and networks


def alliance_membership_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pacts and partners of every state per year, by obligation."""
    from disputelens.operators.alliances import alliance_membership_per_year as membership

    return membership(read_table(spark, data_dir, "alliance_years"))


def alliance_dispute_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispute rows between states allied that year."""
    from disputelens.operators.alliances import alliance_dispute_overlap as overlap

    return overlap(read_table(spark, data_dir, "dispute_dyads"), read_table(spark, data_dir, "alliance_years"))


def rivalry_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Networks of states linked by chains of conflicts."""
    from pyspark.sql import functions as F

    from disputelens.operators.graph import connected_components

    rows = load_conflicts(spark, data_dir)
    edges = rows.select(F.col("Statecode_A").alias("src"), F.col("Statecode_B").alias("dst"))
    comps = connected_components(edges)
    return comps.select(F.col("id").alias("Statecode"), "component", "component_size")


def rivalry_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Networks of states linked by chains of one decade's conflicts."""
    from pyspark.sql import functions as F

    from disputelens.operators.graph import connected_components

    decade = (F.floor(F.col("Year") / 10) * 10).cast("int")
    edges = load_conflicts(spark, data_dir).select(
        decade.alias("decade"), F.col("Statecode_A").alias("src"), F.col("Statecode_B").alias("dst")
    )
    comps = connected_components(edges, group=["decade"])
    return comps.select("decade", F.col("id").alias("Statecode"), "component", "component_size")


def ally_support_in_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the defense allies of attacked states defended them, opposed them or stayed out."""
    from disputelens.operators import alliances

    return alliances.ally_support_in_conflicts(
        load_conflicts(spark, data_dir), read_table(spark, data_dir, "alliance_years"), load_iso_codes(spark, data_dir)
    )


def alliance_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defensive blocs per year: states linked by chains of defense pacts."""
    from pyspark.sql import functions as F

    from disputelens.operators.alliances import defense_edges
    from disputelens.operators.graph import connected_components

    edges = defense_edges(read_table(spark, data_dir, "alliance_years")).select(
        "year", F.col("ccode1").alias("src"), F.col("ccode2").alias("dst")
    )
    comps = connected_components(edges, group=["year"])
    return comps.select("year", F.col("id").alias("ccode"), F.col("component").alias("bloc"), F.col("component_size").alias("bloc_size"))


# ---------------------------------------------------------------- profiling


def _disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dispute_dyads")


def _profile(name: str):
    from disputelens.operators import profiling
    from disputelens.schemas import (
        DISPUTE_CATEGORICAL_COLUMNS,
        DISPUTE_CLASS_COLUMNS,
        DISPUTE_CODE_COLUMNS,
        DISPUTE_NUMERIC_COLUMNS,
    )

    num, cat = DISPUTE_NUMERIC_COLUMNS, DISPUTE_CATEGORICAL_COLUMNS
    calls = {
        "profile_shape": lambda df: profiling.profile_shape(df),
        "profile_catalogue": lambda df: profiling.profile_catalogue(df),
        "profile_counts": lambda df: profiling.profile_counts(df, num, cat),
        "profile_frequencies": lambda df: profiling.profile_frequencies(df, ["namea", "nameb", "outcome", "fatlev", "hihost"]),
        "profile_extremes": lambda df: profiling.profile_extremes(df, num),
        "profile_histogram": lambda df: profiling.profile_histogram(df, num, 10),
        "profile_central_tendency": lambda df: profiling.profile_central_tendency(df, num),
        "profile_quantiles": lambda df: profiling.profile_quantiles(df, num),
        "profile_quantiles_approx": lambda df: profiling.profile_quantiles_approx(df, num),
        "profile_box_stats": lambda df: profiling.profile_box_stats(df, num),
        "profile_dispersion": lambda df: profiling.profile_dispersion(df, num),
        "profile_categorical": lambda df: profiling.profile_categorical(df, DISPUTE_CLASS_COLUMNS),
        "profile_pearson": lambda df: profiling.profile_pearson(df, num),
        "profile_spearman": lambda df: profiling.profile_spearman(df, num),
        "profile_kendall": lambda df: profiling.profile_kendall(df, num),
        "profile_kendall_binned": lambda df: profiling.profile_kendall_binned(df, num),
        "profile_pair_density": lambda df: profiling.profile_pair_density(df, "severitya", "severityb", 20),
        "profile_grouped_box": lambda df: profiling.profile_grouped_box(df, "outcome", "severity"),
        "profile_cramers_v": lambda df: profiling.profile_cramers_v(df, DISPUTE_CODE_COLUMNS),
        "profile_duplicate_rows": lambda df: profiling.profile_duplicate_rows(df),
        "profile_skewness_kurtosis": lambda df: profiling.profile_skewness_kurtosis(df, num),
        "profile_distinct_approx": lambda df: profiling.profile_distinct_approx(df, num, cat),
        "profile_top_values": lambda df: profiling.profile_top_values(
            df, ["namea", "nameb", "notes", "outcome", "fatlev", "severity"], 10
        ),
    }
    return calls[name]


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the raw disputes."""
    return _profile("profile_shape")(_disputes(spark, data_dir))


def profile_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column catalogue of the raw disputes."""
    return _profile("profile_catalogue")(_disputes(spark, data_dir))


def profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct, missing, zero and negative counts of the raw disputes."""
    return _profile("profile_counts")(_disputes(spark, data_dir))


def profile_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value frequencies of the raw disputes' code and name columns."""
    return _profile("profile_frequencies")(_disputes(spark, data_dir))


def profile_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and range of the raw disputes' numeric columns."""
    return _profile("profile_extremes")(_disputes(spark, data_dir))


def profile_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histograms of the raw disputes' numeric columns."""
    return _profile("profile_histogram")(_disputes(spark, data_dir))


def profile_central_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and mode of the raw disputes' numeric columns."""
    return _profile("profile_central_tendency")(_disputes(spark, data_dir))


def profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quantiles of the raw disputes' numeric columns."""
    return _profile("profile_quantiles")(_disputes(spark, data_dir))


def profile_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the raw disputes' numeric columns."""
    return _profile("profile_quantiles_approx")(_disputes(spark, data_dir))


def profile_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of the raw disputes' numeric columns."""
    return _profile("profile_box_stats")(_disputes(spark, data_dir))


def profile_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance and standard deviation of the raw disputes' numeric columns."""
    return _profile("profile_dispersion")(_disputes(spark, data_dir))


def profile_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes and missing fraction of the raw disputes' categorical columns."""
    return _profile("profile_categorical")(_disputes(spark, data_dir))


def profile_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the raw disputes' numeric columns."""
    return _profile("profile_pearson")(_disputes(spark, data_dir))


def profile_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman matrix of the raw disputes' numeric columns."""
    return _profile("profile_spearman")(_disputes(spark, data_dir))


def profile_kendall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Kendall tau-b matrix of the raw disputes' numeric columns."""
    return _profile("profile_kendall")(_disputes(spark, data_dir))


def profile_kendall_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kendall tau-b matrix after quantile binning."""
    return _profile("profile_kendall_binned")(_disputes(spark, data_dir))


def profile_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-dimensional bin counts of the side severities."""
    return _profile("profile_pair_density")(_disputes(spark, data_dir))


def profile_grouped_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of severity per outcome code."""
    return _profile("profile_grouped_box")(_disputes(spark, data_dir))


def profile_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts of the raw disputes' columns."""
    return _profile("profile_distinct_approx")(_disputes(spark, data_dir))


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent values of chosen columns."""
    return _profile("profile_top_values")(_disputes(spark, data_dir))


def profile_cramers_v(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association of the raw disputes' names and codes with each other."""
    return _profile("profile_cramers_v")(_disputes(spark, data_dir))


def profile_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw dispute rows that occur more than once."""
    return _profile("profile_duplicate_rows")(_disputes(spark, data_dir))


def profile_skewness_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness and excess kurtosis of the raw disputes' numeric columns."""
    return _profile("profile_skewness_kurtosis")(_disputes(spark, data_dir))


def profile_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Profile the raw disputes in one call and store the long report."""
    from disputelens.operators import profiling
    from disputelens.schemas import DISPUTE_CATEGORICAL_COLUMNS, DISPUTE_CLASS_COLUMNS, DISPUTE_NUMERIC_COLUMNS

    out = out or table_path(spark, "profile_report", data_dir)
    report = profiling.profile_report(
        _disputes(spark, data_dir), DISPUTE_NUMERIC_COLUMNS, DISPUTE_CATEGORICAL_COLUMNS, DISPUTE_CLASS_COLUMNS
    )
    parquet_sink(report, out)
    return spark.read.parquet(out)


def profile_text_table(
    spark: SparkSession,
    uri: str,
    sep: str = ",",
    out: str | None = None,
    numeric=None,
    categorical=None,
    multiline: bool = False,
    classes=None,
) -> DataFrame:
    """Profile a delimited text table with a header, stopping on a malformed row; store the report."""
    from disputelens.operators import profiling
    from disputelens.sources import csv_scan_delimited

    out = out or table_path(spark, "profile_report_text", uri)
    report = profiling.profile_report(csv_scan_delimited(spark, uri, sep, multiline), numeric, categorical, classes)
    parquet_sink(report, out)
    return spark.read.parquet(out)
