"""Daily settlement: price each shift's customer charge and carrier pay.

Nine steps run in a fixed order. Each is ``(ops, cards) -> ops`` with the same
rows and columns, and writes its target column only where it is still unset
(NULL or 0), so a rerun changes nothing and already priced shifts are never
touched.

Plan shape: every rate card is first reduced to one row per join key (so a
join can never multiply shift rows), then joined to the shift table without
hints. The cards are small, fixed-size tables; Spark broadcasts them because
their measured size is below ``spark.sql.autoBroadcastJoinThreshold`` and
falls back to a shuffle join if a card ever grows past it. Only the active
days are always broadcast, as their size isn't known beforehand. The only work
that aggregates the shift table itself is the count of active days for
monthly fees, a partial aggregation down to (sector, period, date).
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates, shift, text
from ..functions.shift import unset

MONEY = "decimal(12,2)"


@dataclass(frozen=True)
class SettlementConfig:
    """Business constants of the pricing rules."""

    main_depot: int = 3                      # depot whose town routes use the Sabana card
    capital_city: int = 110                  # city excluded from the Sabana rule
    tier_city: int = 554                     # city paid by productivity tiers
    per_piece_service: int = 5               # servicio priced per piece
    own_fleet: str = "PYP"
    third_parties: tuple = ("TCR", "FDZ1", "FDZ2")
    own_share: Decimal = Decimal("0.90")     # own-fleet pay as a share of the net charge
    monthly_structure: str = "MENSUALIDAD"
    sabana_structure: str = "PXH Camion Poblacion Sabana"
    sabana_model: str = "PXH POB"
    helper_rate_param: str = "valor_hora_auxiliar"
    short_base: str = "BOGPOB"
    cutoff_day: int = 25
    # Productivity tiers for the tier city: upper piece bound and tier name;
    # more pieces than the last bound (or unknown pieces) is the top tier.
    tiers: tuple = ((70, "TURNO1"), (80, "TURNO2"), (90, "TURNO3"), (105, "TURNO4"), (120, "TURNO5"))
    top_tier: str = "TURNO6"
    method_hourly: str = "HORA"
    method_shift: str = "TURNO"
    method_productivity: str = "PRODUCTIVIDAD"
    method_delivery: str = "ENTREGA"
    method_monthly: str = "MENSUALIDAD"
    regular_hours: int = 8                   # paid at the base hourly rate
    overtime_after: int = 9                  # hours beyond this are overtime
    extra: dict = field(default_factory=dict)


DEFAULT = SettlementConfig()


def _lowest_id(df: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """One row per key: the one with the lowest id (cards have no unique business key)."""
    w = Window.partitionBy(*keys).orderBy(F.col(id_col).asc())
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


@dataclass(frozen=True)
class Price:
    """What a pricing rule would write to its target column, and for which shifts."""

    target: str
    applies: Column
    value: Column

    def written(self) -> Column:
        """The target, with the price where the rule applies and nothing is set yet (NULL or 0)."""
        return F.when(self.applies & unset(self.target), self.value.cast(MONEY)).otherwise(F.col(self.target))


# --------------------------------------------------------------------------- lookups
#
# Each lookup reduces one card to a row per join key and left-joins it,
# adding ``_s_``-prefixed columns. The pricing rules below are then plain
# column expressions over the shift and its lookups, so a settlement run
# joins every card once however many steps read it.

def _derive(ops: DataFrame, cfg: SettlementConfig) -> DataFrame:
    """The derived values by which shifts find their cards: helpers, vehicle code, tier, period."""
    pieces = shift.pieces()
    tier_name = F.lit(cfg.top_tier)
    for bound, name in reversed(cfg.tiers):
        tier_name = F.when(pieces <= bound, F.lit(name)).otherwise(tier_name)
    return ops.withColumns({"_s_aux": shift.helper_count(), "_s_code": text.vehicle_code("vehiculo"), "_s_tier": tier_name,
                            "_s_ps": dates.period_start("fecha", cfg.cutoff_day)})


def attach_hourly_rates(x: DataFrame, hourly: DataFrame, cfg: SettlementConfig = DEFAULT) -> DataFrame:
    """Best hourly card per branch. The business rule is a join on
    ``(same city, not monthly) OR (Sabana card for the main depot's town
    routes)``; the disjunction is split into one pre-aggregated equi-join per
    branch, and the rate is the ``greatest`` of both (the maximum over all
    matches, since ``greatest`` skips NULLs)."""
    by_city = _prefixed(hourly.filter(F.col("estructura") != cfg.monthly_structure)
                        .groupBy("base", "tonelaje", "auxiliar").agg(F.max("valor").alias("valor")), "_s_a_")
    sabana = _prefixed(hourly.filter((F.col("estructura") == cfg.sabana_structure)
                                     & (F.col("modelo") == cfg.sabana_model))
                       .groupBy("tonelaje", "auxiliar").agg(F.max("valor").alias("valor")), "_s_b_")
    x = x.join(by_city, (x["ciudad_poblacion"] == by_city["_s_a_base"]) & (x["tonelaje"] == by_city["_s_a_tonelaje"])
               & (x["_s_aux"] == by_city["_s_a_auxiliar"]), "left")
    return x.join(sabana, (x["tonelaje"] == sabana["_s_b_tonelaje"]) & (x["_s_aux"] == sabana["_s_b_auxiliar"])
                  & (x["estacion"] == cfg.main_depot) & (x["ciudad_poblacion"] != cfg.capital_city), "left")


def attach_pay_methods(x: DataFrame, pay_methods: DataFrame, cfg: SettlementConfig = DEFAULT) -> DataFrame:
    """The pay methods of the shift's sector: that with the lowest id
    (``_s_m_``), the delivery method with the lowest id (``_s_dm_``), and
    whether a monthly fee is among them."""
    name = F.col("metodo_pago")
    delivery = F.when(name == cfg.method_delivery, F.col("id_metodo"))
    methods = pay_methods.groupBy(F.col("sector").alias("_s_sector")).agg(
        F.min_by(F.struct("metodo_pago", "modelo"), "id_metodo").alias("first"),
        F.min_by("modelo", delivery).alias("_s_dm_modelo"), F.min(delivery).alias("_s_dm_id_metodo"),
        F.coalesce(F.bool_or(name == cfg.method_monthly), F.lit(False)).alias("_s_monthly"))
    methods = methods.select("_s_sector", F.col("first.metodo_pago").alias("_s_m_metodo_pago"),
                             F.col("first.modelo").alias("_s_m_modelo"), "_s_dm_modelo", "_s_dm_id_metodo", "_s_monthly")
    return x.join(methods, x["sector"] == methods["_s_sector"], "left")


def attach_monthly_cards(x: DataFrame, monthly: DataFrame, days: DataFrame) -> DataFrame:
    """Monthly-fee data per shift: whether its sector has a fee card (which
    excludes it from hourly pricing), the fee, and the active days of its period. The days have a row per sector and
    period, however many shifts there are; they are broadcast, so that no
    shuffle join moves the shifts."""
    fee = _prefixed(_lowest_id(monthly, ["sector"], "id").select("sector", "valor_cobro"), "_s_f_")
    d = F.broadcast(_prefixed(days.select("sector", "period_start", "dias"), "_s_d_"))
    x = x.join(fee, x["sector"] == fee["_s_f_sector"], "left")
    return x.join(d, (x["sector"] == d["_s_d_sector"]) & (x["_s_ps"] == d["_s_d_period_start"]), "left")


def attach_piece_cards(x: DataFrame, piece_rates: DataFrame) -> DataFrame:
    """Per-piece card for (vehicle code, city): the two maxima are taken
    separately, so they may come from different cards; a missing maximum is 0."""
    cards = _prefixed(piece_rates.groupBy("tipo", "poblacion").agg(
        F.coalesce(F.max("entrega"), F.lit(0)).alias("entrega"),
        F.coalesce(F.max("recoleccion"), F.lit(0)).alias("recoleccion")), "_s_p_")
    return x.join(cards, (x["_s_code"] == cards["_s_p_tipo"]) & (x["ciudad_poblacion"] == cards["_s_p_poblacion"]),
                  "left")


def attach_delivery_cards(x: DataFrame, delivery: DataFrame) -> DataFrame:
    """The depot's delivery card for the sector's delivery method (lowest id)."""
    card = _prefixed(_lowest_id(delivery, ["vehiculo_tipo", "modelo", "estacion", "ciudad_poblacion"], "id"), "_s_dc_")
    return x.join(card, (x["_s_code"] == card["_s_dc_vehiculo_tipo"]) & (x["_s_dm_modelo"] == card["_s_dc_modelo"])
                  & (x["estacion"] == card["_s_dc_estacion"])
                  & (x["ciudad_poblacion"] == card["_s_dc_ciudad_poblacion"]), "left")


def attach_helper_rate(x: DataFrame, params: DataFrame, cfg: SettlementConfig = DEFAULT) -> DataFrame:
    """The helper hourly rate as a scalar subquery over the parameter table:
    one value computed once, so no join (not even one to a single row)
    touches the shift table. Parameter names are unique; a missing
    parameter leaves ``_s_pname`` NULL, which means no write."""
    rate = (params.filter(F.col("nombre_parametro") == cfg.helper_rate_param)
            .select(F.max("valor_parametro")).scalar())
    found = (params.filter(F.col("nombre_parametro") == cfg.helper_rate_param)
             .select(F.max("nombre_parametro")).scalar())
    return x.withColumns({"_s_pname": found, "_s_rate": rate})


def band_vehicle_type(vehicle: str, model: str) -> Column:
    """Band key: vehicle prefix (CM for trucks) plus the pay model's last three letters."""
    v = text.normalize_key_text(vehicle)
    prefix = F.coalesce(text.map_codes(v, text.BAND_VEHICLE_PREFIX), v)
    return F.concat(prefix, F.lit(" "), F.right(F.col(model), F.lit(3)))


def attach_freight_cards(x: DataFrame, freight: DataFrame, bands: DataFrame,
                         cfg: SettlementConfig = DEFAULT) -> DataFrame:
    """Carrier pay lookups by the sector's pay method: the freight card, the short-base card, the productivity tier card and the productivity band.

    The band is a range lookup: bands are grouped per (type, tonnage) into
    a list ordered by band id (the band card has a fixed size, so each list
    is short), the list is joined on the equi-keys, and the first band whose
    piece range holds the shift's pieces is taken, so with overlapping bands
    the lowest id wins. No window over the shift table is needed, so the
    lookup adds no shuffle of the shifts whatever their partitioning.
    """
    card = _prefixed(_lowest_id(freight, ["proveedor", "tonelaje", "ciudad_poblacion", "metodo_pago"], "id_flete")
                     .select("proveedor", "tonelaje", "ciudad_poblacion", "metodo_pago", "valor", "hora_extra", "turno"),
                     "_s_c_")
    short = _prefixed(_lowest_id(freight.filter(F.col("base_corta") == cfg.short_base),
                                 ["proveedor", "tonelaje", "metodo_pago"], "id_flete")
                      .select("proveedor", "tonelaje", "metodo_pago", "valor"), "_s_sb_")
    tier = _prefixed(_lowest_id(freight.filter((F.col("metodo_pago") == cfg.method_productivity)
                                               & F.col("sub_tipo").isNotNull()),
                                ["proveedor", "tonelaje", "ciudad_poblacion", "sub_tipo"], "id_flete")
                     .select("proveedor", "tonelaje", "ciudad_poblacion", "sub_tipo", "valor"), "_s_t_")
    band = (bands.groupBy(F.col("vehiculo_tipo").alias("_s_pb_vehiculo_tipo"), F.col("tonelaje").alias("_s_pb_tonelaje"))
            .agg(F.array_sort(F.collect_list(F.struct("id", "piezas_ini", "piezas_fin", "horas_a_pagar")))
                 .alias("_s_pb_list")))
    x = x.withColumn("_s_btype", band_vehicle_type("vehiculo", "_s_m_modelo"))
    x = x.join(card, (x["proveedor"] == card["_s_c_proveedor"]) & (x["tonelaje"] == card["_s_c_tonelaje"])
               & (x["ciudad_poblacion"] == card["_s_c_ciudad_poblacion"])
               & (x["_s_m_metodo_pago"] == card["_s_c_metodo_pago"]), "left")
    x = x.join(short, (x["proveedor"] == short["_s_sb_proveedor"]) & (x["tonelaje"] == short["_s_sb_tonelaje"])
               & (x["_s_m_metodo_pago"] == short["_s_sb_metodo_pago"]), "left")
    x = x.join(tier, (x["proveedor"] == tier["_s_t_proveedor"]) & (x["tonelaje"] == tier["_s_t_tonelaje"])
               & (x["ciudad_poblacion"] == tier["_s_t_ciudad_poblacion"]) & (x["_s_tier"] == tier["_s_t_sub_tipo"])
               & (x["_s_m_metodo_pago"] == cfg.method_productivity)
               & (x["ciudad_poblacion"] == cfg.tier_city), "left")
    return x.join(band, (x["_s_btype"] == band["_s_pb_vehiculo_tipo"]) & (x["tonelaje"] == band["_s_pb_tonelaje"])
               & (x["_s_m_metodo_pago"] == cfg.method_productivity), "left")

def band_hours() -> Column:
    """The paid hours of the first productivity band that holds the shift's pieces."""
    pieces = shift.pieces()
    holding = F.filter("_s_pb_list", lambda b: (pieces >= b["piezas_ini"]) & (pieces <= b["piezas_fin"]))
    return F.try_element_at(holding, F.lit(1))["horas_a_pagar"]


# --------------------------------------------------------------------------- pricing rules
#
# Each rule gives the price it would write to its target column; it is written
# only where the target is still unset (NULL or 0).

def hourly_charge(cfg: SettlementConfig = DEFAULT) -> Price:
    """L1: round(round(hours - idle, 4) x best rate, 0) for closed, non-per-piece
    shifts outside monthly-fee sectors; a NULL result is not written."""
    rate = F.greatest(F.col("_s_a_valor"), F.col("_s_b_valor"))
    hours = F.round(shift.minutes_as_hours(shift.worked_minutes()) - F.col("horas_no_operativas"), 4)
    new = F.round(hours * rate, 0)
    eligible = (F.col("hora_final").isNotNull() & (F.col("servicio") != cfg.per_piece_service)
                & F.col("_s_f_sector").isNull() & new.isNotNull())
    return Price("total_cobro", eligible, new)


def piece_charge(cfg: SettlementConfig = DEFAULT) -> Price:
    """L2: deliveries and pickups at the per-piece card; no card, no write."""
    new = F.round(shift.deliveries() * F.col("_s_p_entrega") + shift.pickups() * F.col("_s_p_recoleccion"), 2)
    eligible = (F.col("servicio") == cfg.per_piece_service) & F.col("_s_p_tipo").isNotNull()
    return Price("total_cobro", eligible, new)


def delivery_charge(cfg: SettlementConfig = DEFAULT) -> Price:
    """L3: deliveries and pickups at the depot's delivery charge card."""
    new = shift.deliveries() * F.col("_s_dc_cobro_entrega") + shift.pickups() * F.col("_s_dc_cobro_recoleccion")
    eligible = F.col("_s_dm_id_metodo").isNotNull() & F.col("_s_dc_id").isNotNull()
    return Price("total_cobro", eligible, new)


def monthly_charge(as_of, cfg: SettlementConfig = DEFAULT) -> Price:
    """L4: the sector's fee over the period's active days, once the period has
    ended; every shift gets a full day's share. Zero or NULL is not written."""
    new = F.round(F.try_divide(F.col("_s_f_valor_cobro"), F.col("_s_d_dias")), 2)
    eligible = (F.col("hora_final").isNotNull() & F.col("_s_monthly")
                & (dates.period_end("fecha", cfg.cutoff_day) < dates.as_date_lit(as_of))
                & new.isNotNull() & (new != 0))
    return Price("total_cobro", eligible, new)


def helper_charge(cfg: SettlementConfig = DEFAULT) -> Price:
    """L5: lunch-adjusted gross hours x helpers x the helper rate, computed on
    minutes and divided once so the half-up rounding to cents is exact."""
    paid_minutes = shift.lunch_adjusted_minutes(shift.worked_minutes()).cast("decimal(10,0)")
    new = F.round(paid_minutes * F.col("_s_aux") * F.col("_s_rate") / F.lit(60).cast("decimal(2,0)"), 2)
    eligible = F.col("hora_final").isNotNull() & F.col("_s_pname").isNotNull()
    return Price("cobro_auxiliar", eligible, new)


def net_charge(cfg: SettlementConfig = DEFAULT) -> Price:
    """L6: charge minus helper charge, NULLs as 0; may be zero or negative."""
    zero = F.lit(0).cast(MONEY)
    new = F.coalesce(F.col("total_cobro"), zero) - F.coalesce(F.col("cobro_auxiliar"), zero)
    return Price("cobro_sin_auxiliar", F.lit(True), new)


def own_fleet_pay(cfg: SettlementConfig = DEFAULT, share: Decimal | None = None) -> Price:
    """L7: own-fleet pay as a fixed share of the net charge, at two places."""
    share = cfg.own_share if share is None else Decimal(str(share))
    new = F.round(F.col("cobro_sin_auxiliar") * F.lit(share), 2)
    return Price("total_turno", F.col("proveedor") == cfg.own_fleet, new)


def third_party_pay(cfg: SettlementConfig = DEFAULT) -> Price:
    """L8: carrier pay by the sector's method. HORA: regular hours at the
    hourly rate plus overtime beyond the threshold (an open shift gives
    NULL, not eight hours). TURNO: the flat rate. PRODUCTIVIDAD: the tier
    card in the tier city, else band hours at the card (or short-base) rate."""
    g = shift.gross_hours(shift.worked_minutes(), 2)
    regular = F.when(g.isNotNull(), F.least(g, F.lit(cfg.regular_hours)))
    overtime = F.when(g.isNotNull(), F.greatest(g - cfg.overtime_after, F.lit(0)))
    hourly = F.round(regular * F.col("_s_c_valor"), 2) + F.round(overtime * F.col("_s_c_hora_extra"), 2)
    short_rule = (F.col("estacion") == cfg.main_depot) & (F.col("ciudad_poblacion") != cfg.capital_city)
    band_rate = F.when(short_rule, F.col("_s_sb_valor")).otherwise(F.col("_s_c_valor"))
    method_name = F.col("_s_m_metodo_pago")
    new = (F.when(method_name == cfg.method_hourly, hourly)
           .when(method_name == cfg.method_shift, F.col("_s_c_turno"))
           .when((method_name == cfg.method_productivity) & (F.col("ciudad_poblacion") == cfg.tier_city),
                 F.col("_s_t_valor"))
           .when(method_name == cfg.method_productivity, F.round(band_hours() * band_rate, 2)))
    priced = method_name.isin(cfg.method_hourly, cfg.method_shift, cfg.method_productivity)
    eligible = F.col("proveedor").isin(*cfg.third_parties) & priced
    return Price("total_turno", eligible, new)


def delivery_pay(cfg: SettlementConfig = DEFAULT) -> Price:
    """L9: carrier pay in per-delivery sectors at the depot's pay card, any provider."""
    new = shift.deliveries() * F.col("_s_dc_pago_entrega") + shift.pickups() * F.col("_s_dc_pago_recoleccion")
    eligible = F.col("_s_dm_id_metodo").isNotNull() & F.col("_s_dc_id").isNotNull()
    return Price("total_turno", eligible, new)


# --------------------------------------------------------------------------- steps

def _finish(x: DataFrame, columns) -> DataFrame:
    return x.select(*columns)


def charge_hourly(ops: DataFrame, hourly: DataFrame, monthly: DataFrame, cfg: SettlementConfig = DEFAULT) -> DataFrame:
    """L1 alone: hourly charge for closed shifts outside monthly-fee sectors."""
    x = attach_hourly_rates(_derive(ops, cfg), hourly, cfg)
    fee_sectors = monthly.select(F.col("sector").alias("_s_f_sector")).distinct()
    x = x.join(fee_sectors, x["sector"] == fee_sectors["_s_f_sector"], "left")
    return _finish(x.withColumn("total_cobro", hourly_charge(cfg).written()), ops.columns)


def charge_per_piece(ops: DataFrame, piece_rates: DataFrame, cfg: SettlementConfig = DEFAULT) -> DataFrame:
    x = attach_piece_cards(_derive(ops, cfg), piece_rates)
    return _finish(x.withColumn("total_cobro", piece_charge(cfg).written()), ops.columns)


def charge_per_delivery(ops: DataFrame, pay_methods: DataFrame, delivery: DataFrame,
                        cfg: SettlementConfig = DEFAULT) -> DataFrame:
    x = attach_delivery_cards(attach_pay_methods(_derive(ops, cfg), pay_methods, cfg), delivery)
    return _finish(x.withColumn("total_cobro", delivery_charge(cfg).written()), ops.columns)


def active_days(ops: DataFrame, cutoff: int = 25) -> DataFrame:
    """Distinct dates with a closed shift per (sector, billing period start).

    Partial aggregation collapses each task's rows to distinct
    (sector, period, date) before the shuffle, so the shuffled volume is
    bounded by sectors x days however many shifts a hot sector has.
    """
    return (ops.filter(F.col("hora_final").isNotNull())
            .withColumn("period_start", dates.period_start("fecha", cutoff))
            .groupBy("sector", "period_start")
            .agg(F.count_distinct("fecha").alias("dias"), F.count(F.lit(1)).alias("turnos")))


def charge_monthly(ops: DataFrame, pay_methods: DataFrame, monthly: DataFrame, as_of,
                   cfg: SettlementConfig = DEFAULT) -> DataFrame:
    x = attach_monthly_cards(attach_pay_methods(_derive(ops, cfg), pay_methods, cfg), monthly, active_days(ops, cfg.cutoff_day))
    return _finish(x.withColumn("total_cobro", monthly_charge(as_of, cfg).written()), ops.columns)


def charge_helpers(ops: DataFrame, params: DataFrame, cfg: SettlementConfig = DEFAULT) -> DataFrame:
    x = attach_helper_rate(_derive(ops, cfg), params, cfg)
    return _finish(x.withColumn("cobro_auxiliar", helper_charge(cfg).written()), ops.columns)


def charge_net(ops: DataFrame, cfg: SettlementConfig = DEFAULT) -> DataFrame:
    return ops.withColumn("cobro_sin_auxiliar", net_charge(cfg).written())


def pay_own_fleet(ops: DataFrame, cfg: SettlementConfig = DEFAULT, share: Decimal | None = None) -> DataFrame:
    return ops.withColumn("total_turno", own_fleet_pay(cfg, share).written())


def pay_third_party(ops: DataFrame, pay_methods: DataFrame, freight: DataFrame, bands: DataFrame,
                    cfg: SettlementConfig = DEFAULT) -> DataFrame:
    x = attach_freight_cards(attach_pay_methods(_derive(ops, cfg), pay_methods, cfg), freight, bands, cfg)
    return _finish(x.withColumn("total_turno", third_party_pay(cfg).written()), ops.columns)


def pay_per_delivery(ops: DataFrame, pay_methods: DataFrame, delivery: DataFrame,
                     cfg: SettlementConfig = DEFAULT) -> DataFrame:
    x = attach_delivery_cards(attach_pay_methods(_derive(ops, cfg), pay_methods, cfg), delivery)
    return _finish(x.withColumn("total_turno", delivery_pay(cfg).written()), ops.columns)


# --------------------------------------------------------------------------- the job

def settle(ops: DataFrame, cards: dict[str, DataFrame], as_of, cfg: SettlementConfig = DEFAULT,
           days: DataFrame | None = None) -> DataFrame:
    """All nine steps in order; each only fills what the earlier ones left unset.

    ``cards`` holds the rate tables by name (hourly_rates, piece_rates,
    pay_methods, freight_rates, productivity_bands, delivery_rates,
    monthly_rates, company_params). Every card is joined once. What the cards
    say about a shift is worked out first, then the steps write it in turn; in
    one go they would be a method too long for the JVM to compile. Only the
    active-days count aggregates the shift table. The result is one lazy plan
    with the input's rows and columns. Where ``ops`` are only some of the
    shifts, give the ``active_days`` of all.
    """
    days = active_days(ops, cfg.cutoff_day) if days is None else days
    x = attach_pay_methods(_derive(ops, cfg), cards["pay_methods"], cfg)
    x = attach_hourly_rates(x, cards["hourly_rates"], cfg)
    x = attach_monthly_cards(x, cards["monthly_rates"], days)
    x = attach_piece_cards(x, cards["piece_rates"])
    x = attach_delivery_cards(x, cards["delivery_rates"])
    x = attach_freight_cards(x, cards["freight_rates"], cards["productivity_bands"], cfg)
    x = attach_helper_rate(x, cards["company_params"], cfg)
    from_cards = {"hourly": hourly_charge(cfg), "piece": piece_charge(cfg), "delivery": delivery_charge(cfg),
                  "monthly": monthly_charge(as_of, cfg), "helper": helper_charge(cfg), "third_party": third_party_pay(cfg),
                  "delivery_pay": delivery_pay(cfg)}
    x = x.withColumns({f"_s_if_{n}": p.applies for n, p in from_cards.items()}
                      | {f"_s_new_{n}": p.value for n, p in from_cards.items()})
    found = {n: Price(p.target, F.col(f"_s_if_{n}"), F.col(f"_s_new_{n}")) for n, p in from_cards.items()}
    for price in (found["hourly"], found["piece"], found["delivery"], found["monthly"], found["helper"], net_charge(cfg),
                  own_fleet_pay(cfg), found["third_party"], found["delivery_pay"]):
        x = x.withColumn(price.target, price.written())
    return x.select(*ops.columns)


def productivity_band_hours(ops: DataFrame, bands: DataFrame, suffix: str = "URB") -> DataFrame:
    """Every productivity band matching each shift's vehicle type, tonnage and pieces.

    One row per (shift, band); a shift with no match keeps one row with NULL
    band columns (a left range join: equi-join on type and tonnage, range
    residual on pieces).
    """
    b = _prefixed(bands.select("id", "vehiculo_tipo", "tonelaje", "piezas_ini", "piezas_fin", "horas_a_pagar"), "_s_b_")
    v = text.normalize_key_text("vehiculo")
    x = ops.withColumns({"_s_type": F.concat(text.map_codes(v, text.BAND_VEHICLE_PREFIX), F.lit(" " + suffix)),
                         "_s_pieces": shift.pieces()})
    x = x.join(b, (x["_s_type"] == b["_s_b_vehiculo_tipo"]) & (x["tonelaje"] == b["_s_b_tonelaje"])
               & x["_s_pieces"].between(b["_s_b_piezas_ini"], b["_s_b_piezas_fin"]), "left")
    return x.select("operacion_id", F.col("_s_b_id").alias("id"), F.col("_s_b_horas_a_pagar").alias("horas_a_pagar"))


def as_of_date(value) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(str(value))
