"""The star schema built from one set of feeds.

``StarBuild`` derives staged snapshots, the five dimensions and the three
facts lazily, each at most once per build. Dimensions are materialised by
their surrogate-key step (a checkpoint), so every fact reuses the same keys.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstar.config import DEFAULT_SETTINGS, LoadSettings
from yardstar.operators.merge import insert_if_absent
from yardstar.plans import dimensions as dims_
from yardstar.plans import facts as facts_
from yardstar.plans.staging import snapshot
from yardstar.sources.feeds import read_feed
from yardstar.store import ensure_checkpoint_dir, warehouse_root
from yardstar.warehouse import run_together

DIM_TABLES = ["Dim_Tempo", "Dim_Cliente", "Dim_Motorista", "Dim_Patio", "Dim_Veiculo"]
FACT_TABLES = ["Fato_Locacao", "Fato_Reserva", "Fato_Movimentacao_Patio"]


class StarBuild:
    """Lazily built staging snapshots, dimensions and facts.

    With ``keyed=False`` the dimensions skip surrogate-key numbering: each
    ``sk_*`` column is the natural key itself (for customers, a text key of
    id and person type that orders like the numbered keys), so joins and
    "highest key per id" lookups give the same rows without the shuffle,
    checkpoint and counting that numbering costs. Reports computed straight
    from the feeds use this; warehouse loads use real keys.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None = None,
                 settings: LoadSettings = DEFAULT_SETTINGS,
                 staged: dict[str, DataFrame] | None = None,
                 existing: dict[str, DataFrame] | None = None, keyed: bool = True):
        self.spark = spark
        self.keyed = keyed
        self.existing = dict(existing or {})
        self.source_dir = source_dir
        self.settings = settings
        self._staged = dict(staged or {})
        if source_dir is not None:
            ensure_checkpoint_dir(spark, warehouse_root(spark, source_dir))

    # Feed columns no dimension or fact uses; they are not read.
    UNUSED = {"locacoes": ["protecoes_extras"], "patios": ["criado_em"]}

    def staged(self, table: str) -> DataFrame:
        if table not in self._staged:
            self._staged[table] = snapshot(self.versions(table), table)
        return self._staged[table]

    def versions(self, table: str) -> DataFrame:
        """Rows to take current rows from: the staged table, or else the feed itself."""
        if table in self._staged:
            return self._staged[table]
        return read_feed(self.spark, self.source_dir, table).drop(*self.UNUSED.get(table, []))

    # dimensions
    @cached_property
    def calendar(self) -> DataFrame:
        return dims_.dim_calendar(self.spark, self.settings)

    @cached_property
    def customer(self) -> DataFrame:
        if not self.keyed:
            rows = dims_.customer_rows(self.staged("clientes"))
            return rows.withColumn("sk_cliente", dims_.customer_natural_key()) \
                .select(*dims_.CUSTOMER_COLS)
        return dims_.dim_customer(self.staged("clientes"), self.existing.get("Dim_Cliente"))

    @cached_property
    def driver(self) -> DataFrame:
        if not self.keyed:
            rows = dims_.driver_rows(self.versions("motoristas"), self.customer)
            return rows.withColumn("sk_motorista", F.col("motorista_id_oltp")) \
                .select(*dims_.DRIVER_COLS)
        return dims_.dim_driver(self.versions("motoristas"), self.customer,
                                self.existing.get("Dim_Motorista"))

    @cached_property
    def yard(self) -> DataFrame:
        if not self.keyed:
            return dims_.yard_rows(self.versions("patios")) \
                .withColumn("sk_patio", F.col("patio_id_oltp")).select(*dims_.YARD_COLS)
        return dims_.dim_yard(self.versions("patios"), self.existing.get("Dim_Patio"))

    @cached_property
    def vehicle(self) -> DataFrame:
        if not self.keyed:
            rows = dims_.vehicle_rows(self.versions("veiculos"), self.staged("grupos_veiculos"),
                                      self.settings.home_company)
            return rows.withColumn("sk_veiculo", F.col("veiculo_id_oltp")) \
                .select(*dims_.VEHICLE_COLS)
        return dims_.dim_vehicle(self.versions("veiculos"), self.staged("grupos_veiculos"),
                                 self.existing.get("Dim_Veiculo"),
                                 home_company=self.settings.home_company)

    def prepare_dimensions(self) -> None:
        """Build the dimensions, independent ones together (drivers need
        customers, so they follow)."""
        run_together({"customer": lambda: self.customer, "yard": lambda: self.yard,
                      "vehicle": lambda: self.vehicle})
        self.driver

    @property
    def dimensions(self) -> facts_.Dimensions:
        return facts_.Dimensions(self.customer, self.driver, self.yard, self.vehicle)

    # facts
    @cached_property
    def rentals_current(self) -> DataFrame:
        return facts_.rentals_current(self.versions("locacoes"))

    @cached_property
    def _rental_split(self):
        return facts_.fact_rental_split(self.rentals_current, self.dimensions, self.settings)

    @cached_property
    def _reservation_split(self):
        return facts_.fact_reservation_split(
            facts_.reservations_current(self.versions("reservas")),
            self.staged("grupos_veiculos"), self.dimensions, self.settings)

    @cached_property
    def _movement_split(self):
        return facts_.fact_movement_split(self.rentals_current, self.dimensions, self.settings)

    def resolve_facts(self, write: Callable[[DataFrame, str], DataFrame]) -> dict[str, DataFrame]:
        """Look up the keys of all fact candidates once. ``write`` stores them under a name
        and reads them back; facts, rejects and counts then share them instead of each
        reducing and joining the staged rows again. Returns the candidates per fact."""
        rentals = lambda: write(facts_.resolved_rentals(
            facts_.rental_candidates(self.rentals_current, self.dimensions, self.settings)), "locacoes")
        reservations = lambda: write(facts_.reservation_candidates(
            facts_.reservations_current(self.versions("reservas")), self.staged("grupos_veiculos"),
            self.dimensions, self.settings).select(*facts_.RESERVATION_COLS[1:], "_motivo"), "reservas")
        found = run_together({"Fato_Locacao": rentals, "Fato_Reserva": reservations})
        found["Fato_Movimentacao_Patio"] = facts_.resolved_movements(found["Fato_Locacao"])
        self._rental_split = facts_.split(found["Fato_Locacao"], "locacao", "locacao_id_oltp")
        self._reservation_split = facts_.split(found["Fato_Reserva"], "reserva", "reserva_id_oltp")
        self._movement_split = facts_.split(found["Fato_Movimentacao_Patio"], "movimentacao", "locacao_id_oltp")
        return found

    @property
    def rental_rows(self) -> DataFrame:
        """Kept rental fact rows without their own surrogate key (enough for reports)."""
        return self._rental_split[0]

    @property
    def reservation_rows(self) -> DataFrame:
        return self._reservation_split[0]

    @property
    def movement_rows(self) -> DataFrame:
        return self._movement_split[0]

    # Per fact: its key, columns, natural id and kept candidates.
    FACTS = {"Fato_Locacao": ("sk_locacao", facts_.RENTAL_COLS, "locacao_id_oltp", "rental_rows"),
             "Fato_Reserva": ("sk_reserva", facts_.RESERVATION_COLS, "reserva_id_oltp", "reservation_rows"),
             "Fato_Movimentacao_Patio": ("sk_movimentacao_patio", facts_.MOVEMENT_COLS, "locacao_id_oltp",
                                         "movement_rows")}

    def new_facts(self, name: str) -> DataFrame:
        """Kept candidates whose id is not loaded yet, with fresh keys above all
        existing ones. Only ids and keys of the existing fact are read."""
        sk, cols, id_col, rows = self.FACTS[name]
        body = getattr(self, rows).select(*[c for c in cols if c != sk])
        old = self.existing.get(name)
        if old is None:
            return facts_.with_key(body, sk, cols)
        return insert_if_absent(old, body, [id_col], sk_col=sk).select(*cols)

    def _insert(self, name: str) -> DataFrame:
        """The fact after an insert-only load: existing rows and the new ones."""
        old, new = self.existing.get(name), self.new_facts(name)
        return new if old is None else old.select(*new.columns).unionByName(new)

    @cached_property
    def rental(self) -> DataFrame:
        return self._insert("Fato_Locacao")

    @cached_property
    def reservation(self) -> DataFrame:
        return self._insert("Fato_Reserva")

    @cached_property
    def movement(self) -> DataFrame:
        return self._insert("Fato_Movimentacao_Patio")

    @property
    def rejects(self) -> DataFrame:
        return (self._rental_split[1].unionByName(self._reservation_split[1])
                .unionByName(self._movement_split[1]))

    def table(self, name: str) -> DataFrame:
        return {
            "Dim_Tempo": lambda: self.calendar, "Dim_Cliente": lambda: self.customer,
            "Dim_Motorista": lambda: self.driver, "Dim_Patio": lambda: self.yard,
            "Dim_Veiculo": lambda: self.vehicle, "Fato_Locacao": lambda: self.rental,
            "Fato_Reserva": lambda: self.reservation,
            "Fato_Movimentacao_Patio": lambda: self.movement,
        }[name]()
