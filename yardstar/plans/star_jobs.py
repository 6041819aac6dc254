"""Dimension, fact and report jobs over a set of feeds, without writing.

Each job builds only what it needs from the feeds under ``source_dir`` and
returns the resulting DataFrame; the warehouse loads in ``load`` publish the
same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardstar.plans import facts as facts_
from yardstar.plans import reports as rep
from yardstar.plans.star import StarBuild


def build_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: one row per customer id and person type."""
    return StarBuild(spark, source_dir).customer


def build_dim_driver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver dimension linked to the responsible customer's row."""
    return StarBuild(spark, source_dir).driver


def build_dim_yard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yard dimension with city and state parsed from the address."""
    return StarBuild(spark, source_dir).yard


def build_dim_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicle dimension with class folded in and fleet origin marked."""
    return StarBuild(spark, source_dir).vehicle


def _keyed(spark: SparkSession, source_dir: str) -> StarBuild:
    b = StarBuild(spark, source_dir)
    b.prepare_dimensions()
    return b


def build_fact_rental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rental fact with planned, actual and remaining days."""
    return _keyed(spark, source_dir).rental


def build_fact_reservation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reservation fact linked to one vehicle standing for its class."""
    return _keyed(spark, source_dir).reservation


def build_fact_yard_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yard movement fact: one row per returned rental with a return yard."""
    return _keyed(spark, source_dir).movement


def fact_load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every candidate a fact load drops, with the first failed lookup."""
    return StarBuild(spark, source_dir, keyed=False).rejects


def yard_control(spark: SparkSession, source_dir: str) -> DataFrame:
    b = StarBuild(spark, source_dir, keyed=False)
    return rep.report_yard_control(rep.yard_control_parts(b.rental_rows), b.vehicle, b.yard)


def active_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    b = StarBuild(spark, source_dir, keyed=False)
    return rep.report_active_rentals(rep.active_rental_parts(b.rental_rows), b.vehicle)


def active_reservations(spark: SparkSession, source_dir: str) -> DataFrame:
    b = StarBuild(spark, source_dir, keyed=False)
    return rep.report_reservations(rep.reservation_parts(b.reservation_rows), b.vehicle, b.yard, b.customer)


def class_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    b = StarBuild(spark, source_dir, keyed=False)
    return rep.report_class_popularity(rep.class_popularity_parts(b.rental_rows), b.vehicle, b.customer)


def transition_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Markov transition matrix of fleet movement between yards."""
    b = StarBuild(spark, source_dir, keyed=False)
    return rep.yard_transition_matrix(rep.movement_parts(b.movement_rows), b.yard)


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("DataFrame", "SparkSession",
                                                                    "StarBuild", "facts_", "rep")]
