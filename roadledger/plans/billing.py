"""Billing batches prepared from worksheet rows.

Each worksheet row carries its batch (the workbook) and its position
(``row_idx``), because "first row" and "last row wins" rules depend on sheet
order. All rules are per-key aggregations with ``min_by``/``max_by`` on the
row position, which Spark combines map-side, so a batch of any size never
has to be held by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import money, text

# Text marking own-fleet vehicles in the settlement sheet.
OWN_FLEET_MARK = "PROPIO"
# Largest absolute balance an own-fleet manifest may show and still be settled.
BALANCE_TOLERANCE = 10


def valid_cell(c) -> Column:
    """Present, not blank and not 'nan' after stripping (the sheets' notion of a filled cell)."""
    return text.is_valid_text(c, ("nan",))


def _varies(c: str) -> Column:
    """Whether a column takes more than one value, a missing value counting as one."""
    filled = F.count(F.col(c))
    return F.coalesce(F.min(c) != F.max(c), F.lit(False)) | ((filled > 0) & (filled < F.count(F.lit(1))))


def preinvoice_batch(rows: DataFrame, batch: str = "batch", row_idx: str = "row_idx", remesa: str = "remesa",
                     amount: str = "amount_text", origin: str = "origen", destination: str = "destino",
                     agency: str = "agencia", notes: str | None = None) -> DataFrame:
    """Pre-invoice lines per (batch, consignment) with the batch header.

    Header: origin, destination and agency of the batch's first valid row;
    ``varia`` is true when any of them takes more than one value among valid
    rows. Amount: money text read as a whole amount, kept when non-NULL and
    not negative; per consignment the last valid row with a kept amount
    wins. With ``notes``, the batch's distinct notes are sorted and joined by
    ' | '.
    """
    valid = rows.filter(valid_cell(remesa)).withColumns({
        "__rem": text.strip_ws(remesa),
        "__o": text.strip_ws(origin), "__d": text.strip_ws(destination), "__a": text.strip_ws(agency),
        "__amt": money.parse_money(amount),
    })
    header_aggs = [F.min_by(F.struct("__o", "__d", "__a"), F.col(row_idx)).alias("__h"),
                   (_varies("__o") | _varies("__d") | _varies("__a")).alias("varia")]
    header = valid.groupBy(batch).agg(*header_aggs)
    if notes:
        distinct_notes = (valid.filter(valid_cell(notes)).select(batch, text.strip_ws(notes).alias("__n")).distinct())
        joined = distinct_notes.groupBy(batch).agg(F.array_join(F.array_sort(F.collect_list("__n")), " | ").alias("__notes"))
        joined = joined.withColumnRenamed(batch, "__nb")
        header = header.join(joined, header[batch].eqNullSafe(joined["__nb"]), "left").drop("__nb")
    lines = (valid.filter(F.col("__amt").isNotNull() & (F.col("__amt") >= 0))
             .groupBy(batch, "__rem").agg(F.max_by("__amt", F.col(row_idx)).alias("valor")))
    header = header.withColumnRenamed(batch, "__b")
    out = lines.join(header, lines[batch].eqNullSafe(header["__b"])).select(
        F.col(batch), F.col("__rem").alias("remesa"), "valor", F.col("__h.__o").alias("origen"),
        F.col("__h.__d").alias("destino"), F.col("__h.__a").alias("agencia"), "varia",
        *([F.col("__notes").alias("observaciones")] if notes else []))
    return out


def invoice_additions(rows: DataFrame, row_idx: Sequence[str], invoice: str = "factura", date: str = "fecha_factura",
                      remesa: str = "remesa", amount: str = "valor") -> DataFrame:
    """Consignments to add to existing invoices, grouped by (invoice, date).

    The last row per (invoice, date, consignment) in sheet order wins before
    its amount is parsed, so an unreadable last amount leaves the line
    unpriced even if an earlier row was readable; negatives are allowed.
    ``lineas`` counts the distinct consignments of the invoice and date.
    """
    keys = [invoice, date, remesa]
    valid = rows.filter(valid_cell(invoice) & valid_cell(date) & valid_cell(remesa))
    order = F.struct(*[F.col(c) for c in row_idx])
    last = valid.groupBy(*keys).agg(F.max_by(F.col(amount), order).alias("__text"))
    counts = last.groupBy(invoice, date).agg(F.count(F.lit(1)).alias("lineas"))
    return (last.join(counts, [invoice, date])
            .select(invoice, date, remesa, money.parse_money("__text").alias("valor"), "lineas"))


def worklist_counts(settlements: DataFrame, specials: DataFrame, preinvoices: DataFrame, additions: DataFrame,
                    manifest_col: str = "manifiesto", remesa_col: str = "remesa", invoice: str = "factura",
                    date: str = "fecha_factura") -> DataFrame:
    """Work waiting in the four billing sheets, as one row.

    Valid rows of the settlement, special-service and pre-invoice sheets,
    and distinct (invoice, date) pairs among valid rows of the additions
    sheet; ``total`` is their sum. Each count is a global aggregate with
    partial counts per task.
    """
    pairs = (additions.filter(valid_cell(invoice) & valid_cell(date) & valid_cell(remesa_col))
             .select(invoice, date).distinct().agg(F.count(F.lit(1))))
    # Each figure is a global aggregate used as a scalar subquery: computed once, no joins.
    counts = settlements.agg(F.count_if(valid_cell(manifest_col)).alias("liquidaciones")).select(
        "liquidaciones",
        specials.agg(F.count_if(valid_cell(remesa_col))).scalar().alias("servicios_especiales"),
        preinvoices.agg(F.count_if(valid_cell(remesa_col))).scalar().alias("prefacturas"),
        pairs.scalar().alias("facturas"))
    return counts.withColumn("total", F.col("liquidaciones") + F.col("servicios_especiales")
                             + F.col("prefacturas") + F.col("facturas"))


def special_service_charges(rows: DataFrame, key: str, remesa: str = "remesa", amount: str = "amount_text"
                            ) -> tuple[DataFrame, DataFrame]:
    """Rounded amount per valid consignment of special services.

    Rows without a valid consignment are skipped. A blank amount becomes an
    error row (``estado`` 'error', no value); otherwise the amount is rounded
    half to even. Returns ``(charges, errors)``.
    """
    valid = rows.filter(valid_cell(remesa))
    blank = text.is_blank(amount)
    rounded = F.bround(text.try_cast(text.strip_ws(amount), "decimal(38,18)"), 0)
    charges = valid.select(key, remesa, F.when(~blank, text.try_cast(rounded, "bigint")).alias("valor"),
                           F.when(blank, F.lit("error")).otherwise(F.lit("ok")).alias("estado"))
    errors = charges.filter(F.col("estado") == "error")
    return charges, errors


def manifest_settlements(rows: DataFrame, balances: DataFrame | None = None, manifest: str = "manifiesto",
                         vehicle_type: str = "tipo_vehiculo", pay: str = "total_turno_text",
                         insurance: str = "poliza_text") -> DataFrame:
    """Settle long-haul manifests.

    Own fleet when the vehicle type contains 'PROPIO'. Pay is rounded half to
    even (commas removed first). Insurance is waived when its cell is
    null-like or 0. Own-fleet manifests also need an absolute balance of at
    most 10; a missing or unreadable one holds them back. ``balances`` has
    (manifiesto, saldo_text) as read from the carrier's screen, the greatest
    balance counting where a manifest repeats. Without it nothing is checked.
    """
    valid = rows.filter(valid_cell(manifest))
    own = F.coalesce(F.upper(F.col(vehicle_type)).contains(OWN_FLEET_MARK), F.lit(False))
    pay_value = money.coerce_amount(pay, strip_commas=True)
    ins_text = text.clean_cell(insurance)
    ins_value = text.try_cast(F.regexp_replace(ins_text, ",", ""), "decimal(38,2)")
    waived = ins_text.isNull() | F.coalesce(ins_value == 0, F.lit(False))
    x = valid.withColumns({"propio": own, "pago": pay_value, "poliza_exonerada": waived})
    if balances is not None:
        saldo = text.try_cast(text.strip_ws(F.regexp_replace("saldo_text", "[,$]", "")), "decimal(38,2)")
        b = balances.groupBy(F.col(manifest).alias("__m")).agg(F.max_by(saldo, F.abs(saldo)).alias("__saldo"))
        x = x.join(b, x[manifest] == b["__m"], "left").drop("__m")
    else:
        x = x.withColumn("__saldo", F.lit(None).cast("decimal(38,2)"))
    balance_ok = F.lit(balances is None) | F.coalesce(F.abs(F.col("__saldo")) <= BALANCE_TOLERANCE, F.lit(False))
    return (x.withColumn("liquidable", ~F.col("propio") | balance_ok)
            .select(manifest, "propio", "pago", "poliza_exonerada", F.col("__saldo").alias("saldo"), "liquidable"))
