"""County-level comparison of the 2016 and 2020 election results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    initcap,
    lit,
    nullif,
    regexp_extract,
)

from tallyworks.functions.strings import before_first, recode
from tallyworks.operators.joins import HOT_KEY_ROWS, join_many_to_many, unmatched_keys
from tallyworks.operators.reshape import expand_rows
from tallyworks.plans.elections.results import (
    parse_county_votes,
    export_results,
    read_result_pages,
)
from tallyworks.runtime import cached, materialize
from tallyworks.sources.tables import read_table
from tallyworks.sources.warehouse import Warehouse

YEARS = (2016, 2020)

# States where the winning party changed between the two elections.
FLIPPED_STATES = ("arizona", "georgia", "michigan", "pennsylvania", "wisconsin")

# Maps county names on the result pages to their spelling in the FIPS code lookup.
COUNTY_NAME_CORRECTIONS = {
    "georgia,dekalb": "georgia,de kalb",
    "michigan,st. clair": "michigan,st clair",
    "michigan,st. joseph": "michigan,st joseph",
    "michigan,st. croix": "michigan,st croix",
    "wisconsin,st. croix": "wisconsin,st croix",
}

# Vote column for each party. Result pages list the state's winner first.
PARTY_COLUMNS = {"dem": "first_votes", "gop": "second_votes"}


@dataclass(frozen=True)
class Elections:
    """Results of both elections, keyed by ``state_county``. Either side may contain duplicate keys."""

    prior: DataFrame
    current: DataFrame

    def compared(self) -> DataFrame:
        """Join both years' results on ``state_county`` (many-to-many)."""
        return join_many_to_many(self.prior, self.current, "state_county")

    def unmatched(self) -> DataFrame:
        """Return the join keys present in only one election, with that year in ``found_in``."""
        keys = unmatched_keys(self.prior, self.current, ["state_county"])
        return keys.selectExpr(
            "state_county",
            f"if(side = 'left', {YEARS[0]}, {YEARS[1]}) AS found_in",
            "n_rows",
        )

    def state_totals(self) -> DataFrame:
        """Sum the ``votes`` of the joined results by state, party and year.

        Each side is pre-aggregated by key and weighted by the other side's row count to avoid join fan-out.
        """
        prior, current = (
            df.groupBy("state_county").agg(
                count("*").alias(f"rows_{year}"),
                *[
                    F.sum(f"{party}_{year}").alias(f"{party}_{year}")
                    for party in PARTY_COLUMNS
                ],
            )
            for df, year in zip((self.prior, self.current), YEARS)
        )
        counties = prior.join(current, "state_county").withColumn(
            "state_name", initcap(_extract_state())
        )
        row_exprs = [
            {
                "party": f"'{party}'",
                "election_year": str(year),
                "votes": f"{party}_{year} * rows_{other_year}",
            }
            for party in PARTY_COLUMNS
            for year, other_year in (YEARS, YEARS[::-1])
        ]
        votes = expand_rows(counties, row_exprs, ["state_name"])
        return votes.groupBy("state_name", "party", "election_year").agg(
            F.sum("votes").alias("votes")
        )

    def margin_map(self, vertices: DataFrame) -> DataFrame:
        """Join each year's ``margin`` (Democratic lead as a share of total votes) to county polygon vertices."""
        vertex_cols = ["polygon_id", "vertex_order", "lon", "lat"]
        geometry = vertices.select(
            concat_ws(",", "state_name", "county_name").alias("state_county"),
            *vertex_cols,
        )
        margin_exprs = [
            {
                "election_year": str(year),
                "margin": f"try_divide(dem_{year} - gop_{year}, total_{year})",
            }
            for year in YEARS
        ]
        margins = materialize(
            expand_rows(self.compared(), margin_exprs, ["state_county"])
        )
        joined = join_many_to_many(margins, geometry, "state_county")
        return joined.select("state_county", "election_year", *vertex_cols, "margin")


def _extract_state() -> Column:
    return before_first("state_county", ",")


def _parse_county_code(column: str) -> Column:
    return nullif(regexp_extract(column, r"\A *0*([0-9]+) *\z", 1), lit("")).alias(
        "code"
    )


def align_elections(
    prior_results: DataFrame,
    county_codes: DataFrame,
    current_results: DataFrame,
    states: Sequence[str] = FLIPPED_STATES,
    corrections: Mapping[str, str] = COUNTY_NAME_CORRECTIONS,
    party_columns: Mapping[str, str] = PARTY_COLUMNS,
    hot_rows: int = HOT_KEY_ROWS,
) -> Elections:
    """Normalize both elections to the ``state_county`` join key and filter to the given states.

    Prior results are joined to county names by FIPS code and materialized to avoid recomputation. To handle
    skew, a code that produces more than ``hot_rows`` rows is split across tasks. County names in
    ``current_results`` are standardized with ``corrections``.
    """
    state_filter = _extract_state().isin(*states)
    lookup = county_codes.select(
        _parse_county_code("fips"), col("polyname").alias("state_county")
    ).filter(state_filter)
    prior = prior_results.select(
        _parse_county_code("fips_code"), "total_2016", "dem_2016", "gop_2016"
    )
    current = current_results.select(
        recode(col("state_county"), corrections, keep_unmapped=True).alias(
            "state_county"
        ),
        expr("try_add(try_add(first_votes, second_votes), other_votes) AS total_2020"),
        *[col(party_columns[party]).alias(f"{party}_2020") for party in PARTY_COLUMNS],
    )
    prior_with_names = join_many_to_many(prior, lookup, "code", hot_rows).drop("code")
    return Elections(materialize(prior_with_names), current.filter(state_filter))


def compare_elections(
    pages: DataFrame,
    prior_results: DataFrame,
    county_codes: DataFrame,
    warehouse: Warehouse,
    states: Sequence[str] = FLIPPED_STATES,
    corrections: Mapping[str, str] = COUNTY_NAME_CORRECTIONS,
) -> DataFrame:
    """Export the parsed result pages to CSV and join the export to the prior election's results.

    Writes ``county_results``, ``unmatched_counties`` and ``county_comparison``. Returns ``county_comparison``.
    """
    elections = align_elections(
        prior_results,
        county_codes,
        export_results(pages, warehouse),
        states,
        corrections,
    )
    tables = {
        "county_comparison": elections.compared(),
        "unmatched_counties": elections.unmatched(),
    }
    return warehouse.replace_all(tables)["county_comparison"]


def _read_lookups(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, sf_dir, name) for name in ("prior_results", "county_codes")
    ]


def _load_elections(spark: SparkSession, sf_dir: str) -> Elections:
    return align_elections(
        *_read_lookups(spark, sf_dir),
        parse_county_votes(read_result_pages(spark, sf_dir)),
    )


def election_county_compare(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return both years' votes for each county in the flipped states."""
    warehouse = Warehouse(spark, output)
    return compare_elections(
        read_result_pages(spark, sf_dir), *_read_lookups(spark, sf_dir), warehouse
    )


def election_unmatched_counties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the counties in the flipped states whose name appears in only one election."""
    return _load_elections(spark, sf_dir).unmatched()


def election_unnamed_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return prior-election FIPS codes missing from the lookup, with the votes dropped before comparison."""
    prior_results, county_codes = _read_lookups(spark, sf_dir)
    totals = prior_results.groupBy("fips_code").agg(
        count("*").alias("n_rows"), F.sum("total_2016").alias("votes")
    )
    known_codes = county_codes.select(_parse_county_code("fips")).dropna().distinct()
    return (
        totals.select("*", _parse_county_code("fips_code"))
        .join(known_codes, "code", "left_anti")
        .drop("code")
    )


def election_state_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum votes by flipped state, party and year for the counties present in both elections."""
    return _load_elections(spark, sf_dir).state_totals()


def election_margin_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the data for a choropleth map of county margins in both elections."""
    elections = _load_elections(spark, sf_dir)
    with cached(elections.current):
        return elections.margin_map(read_table(spark, sf_dir, "county_vertices"))
