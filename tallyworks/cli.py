"""The command line: whole jobs on real files, and ready-made queries on a folder of raw tables."""

from __future__ import annotations

import argparse
import datetime
import importlib
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.attrition.study import run_attrition_study
from tallyworks.plans.churn.scoring import fit_churn_model, score_subscribers
from tallyworks.plans.churn.study import run_churn_study
from tallyworks.plans.churn.subscribers import Subscribers
from tallyworks.plans.elections.compare import FLIPPED_STATES, compare_elections
from tallyworks.plans.reviews.study import run_review_study
from tallyworks.plans.shop.pages import export_reviews
from tallyworks.plans.videos.curate import merge_landed_files
from tallyworks.plans.videos.ingest import read_categories
from tallyworks.plans.videos.lakehouse import build_lakehouse
from tallyworks.plans.videos.refresh import (
    Questions,
    refresh_reports,
    summarize_reports,
)
from tallyworks.session import build_session
from tallyworks.sources.landing import FolderLanding
from tallyworks.sources.tables import read_table, stream_table
from tallyworks.sources.warehouse import Warehouse
from tallyworks.streaming import ratings, trending

STUDIES = {
    "reviews": run_review_study,
    "churn": run_churn_study,
    "attrition": run_attrition_study,
}
CHURN_STEPS = {"fit": fit_churn_model, "score": score_subscribers}


def _query(
    spark: SparkSession, options: argparse.Namespace, warehouse: Warehouse
) -> DataFrame:
    """Run a ready-made query on a folder of raw tables, and store its result under its name."""
    module, _, name = options.name.rpartition(".")
    query = getattr(importlib.import_module(f"tallyworks.plans.{module}"), name)
    publishes = (
        {"output": warehouse.folder}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    return warehouse.replace(name, query(spark, options.source, **publishes))


def _lakehouse(
    spark: SparkSession, options: argparse.Namespace, warehouse: Warehouse
) -> DataFrame:
    """Build the trending tables from a landing folder of CSV and JSON files."""
    landing = FolderLanding(spark, options.source)
    return build_lakehouse(landing, landing, warehouse)


def _merge(
    spark: SparkSession, options: argparse.Namespace, warehouse: Warehouse
) -> DataFrame:
    """Merge a folder of newly landed chart files into a lakehouse."""
    return merge_landed_files(
        FolderLanding(spark, options.source), warehouse.read("categories"), warehouse
    )


def _refresh(
    spark: SparkSession, options: argparse.Namespace, warehouse: Warehouse
) -> DataFrame:
    """Merge a folder of newly landed chart files into a lakehouse, and publish all video reports."""
    questions = Questions(
        options.category, options.day, options.keyword, options.exclude
    )
    reports = refresh_reports(
        FolderLanding(spark, options.source),
        warehouse.read("categories"),
        warehouse,
        questions,
    )
    return summarize_reports(reports, questions.keyword)


def _churn(
    spark: SparkSession, options: argparse.Namespace, warehouse: Warehouse
) -> DataFrame:
    """Fit and store the churn model, or score all subscribers with the stored one."""
    return CHURN_STEPS[options.name](Subscribers.read(spark, options.source), warehouse)


def _product_reviews(
    spark: SparkSession, options: argparse.Namespace, warehouse: Warehouse
) -> DataFrame:
    """Export the reviews on stored shop pages as CSV."""
    return export_reviews(
        read_table(spark, options.source, "product_pages", spread=True), warehouse
    )


def _elections(
    spark: SparkSession, options: argparse.Namespace, warehouse: Warehouse
) -> DataFrame:
    """Export county results from stored pages, and compare them with the earlier election."""
    tables = [
        read_table(spark, options.source, name)
        for name in ("result_pages", "prior_results", "county_codes")
    ]
    return compare_elections(*tables, warehouse, options.states)


def _study(
    spark: SparkSession, options: argparse.Namespace, warehouse: Warehouse
) -> DataFrame:
    """Run a whole modelling study on a CSV file or folder."""
    return STUDIES[options.name](options.source, warehouse)


def _follow(
    spark: SparkSession, options: argparse.Namespace, warehouse: Warehouse
) -> DataFrame:
    """Keep a table current from a growing raw table, resuming where the last run stopped."""
    if options.name == "ratings":
        reviews = stream_table(
            spark, options.source, "business_reviews", ratings.REVIEW_SCHEMA
        )
        return ratings.merge_review_stream(reviews, warehouse, options.every)
    files = stream_table(
        spark, options.source, "landed_files", trending.LANDED_FILES_SCHEMA
    )
    return trending.merge_landed_file_stream(
        files, read_categories(spark, options.source), warehouse, options.every
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyworks", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(job, **name) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__.strip("_").replace("_", "-"), help=job.__doc__
        )
        if name:
            added.add_argument("name", **name)
        added.add_argument("source", help="the folder or file to read")
        added.add_argument("warehouse", help="the folder that holds the output tables")
        added.set_defaults(job=job)
        return added

    command(
        _query,
        help="a function under tallyworks.plans, such as videos.reports.top_channel",
    )
    command(_lakehouse)
    command(_merge)
    refresh = command(_refresh)
    refresh.add_argument("--category", default=Questions.category)
    refresh.add_argument(
        "--day", default=Questions.day, type=datetime.date.fromisoformat
    )
    refresh.add_argument("--keyword", default=Questions.keyword)
    refresh.add_argument(
        "--exclude",
        nargs="*",
        default=Questions.exclude,
        help="category titles left out of ranks",
    )
    command(_churn, choices=CHURN_STEPS)
    command(_product_reviews)
    command(_elections).add_argument(
        "--states", nargs="+", default=FLIPPED_STATES, help="lower-case state names"
    )
    command(_study, choices=STUDIES)
    follow = command(_follow, choices=["trending", "ratings"])
    follow.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    options = _parser().parse_args(arguments)
    spark = build_session()
    options.job(spark, options, Warehouse(spark, options.warehouse)).show()
