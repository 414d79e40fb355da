"""Fleet data: own-fleet API documents and the third-party vehicle feed.

The API returns nested vehicle documents, fetched page by page, sometimes
twice with different values; the newest fetch wins. The third-party feed is
a flat text export where a plate repeats with other drivers or values and
test rows and trailing blank rows are mixed in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..functions import text
from ..operators import changes
from ..operators.ranking import latest_per_key

# Vehicle class ids by upper-cased API type name; unknown types are class 13.
VEHICLE_CLASS_BY_TYPE = {
    "NKR": 1, "NHR": 2, "NNR": 3, "FRR": 4, "NPR": 5, "NQR": 6,
    "SENCILLO": 7, "MOTOCARRO": 8, "TRACTOCAMION": 11, "VAN": 12,
    "NO ESPECIFICADO": 13,
}
UNSPECIFIED_CLASS = 13
TRAILER_TYPE = "PATINETA"
# Trailer heads by (brand, line), compared ignoring case: the heavy ones are
# class 10, the regular ones class 9; other trailers are unspecified.
HEAVY_TRAILERS = (("International", "7600 SBA 4X2"), ("Hino", "500 SG1AF7B"), ("Sinotruck", "ZZ4187N361GF1"))
REGULAR_TRAILERS = (("Freightliner", "M2 106"), ("Mercedes Benz", "ATEGO 1730 S"), ("Renault", "MIDLUM 280"))
HEAVY_TRAILER_CLASS = 10
REGULAR_TRAILER_CLASS = 9

FEED_TEXT_COLUMNS = ("placa", "marca", "linea", "modelo", "ciudad_conductor_txt", "capacidad", "estado_vehiculo",
                     "nombre_conductor", "cc_conductor", "celular_conductor", "direccion_conductor")
TEST_MARKER = "PRUEBA"


def _trailer_key(brand, line) -> Column:
    return F.concat_ws("|", F.lower(text.strip_ws(brand)), F.lower(text.strip_ws(line)))


def vehicle_class(type_col="typeName", brand_col="brandName", line_col="lineName") -> Column:
    """Class id of a fleet vehicle from its type name, with the trailer rule by brand and line."""
    kind = F.upper(text.strip_ws(type_col))
    by_type = text.map_codes(kind, VEHICLE_CLASS_BY_TYPE, UNSPECIFIED_CLASS)
    trailers = {f"{b.lower()}|{ln.lower()}": HEAVY_TRAILER_CLASS for b, ln in HEAVY_TRAILERS}
    trailers.update({f"{b.lower()}|{ln.lower()}": REGULAR_TRAILER_CLASS for b, ln in REGULAR_TRAILERS})
    by_model = text.map_codes(_trailer_key(brand_col, line_col), trailers, UNSPECIFIED_CLASS)
    return F.when(F.coalesce(kind == TRAILER_TYPE, F.lit(False)), by_model).otherwise(by_type).cast("int")


def parse_api_timestamp(c) -> Column:
    """First readable form of an API time: ISO (cut at the first '.'), day-first
    24-hour, or day-first 12-hour with 'a. m.'/'p. m.'; NULL otherwise."""
    s = text.strip_ws(c)
    iso = F.try_to_timestamp(F.substring_index(s, ".", 1), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    day_first = F.try_to_timestamp(s, F.lit("dd/MM/yyyy HH:mm:ss"))
    twelve = F.regexp_replace(F.regexp_replace(s, r" a\. m\.$", " AM"), r" p\. m\.$", " PM")
    day_first_12 = F.when(s.rlike(r" [ap]\. m\.$"), F.try_to_timestamp(twelve, F.lit("dd/MM/yyyy hh:mm:ss a")))
    return F.coalesce(iso, day_first, day_first_12).cast("timestamp_ntz")


def parse_api_date(c) -> Column:
    """Date part of an API date-time (text before 'T'), NULL when unreadable."""
    return F.try_to_timestamp(F.substring_index(text.strip_ws(c), "T", 1), F.lit("yyyy-MM-dd")).cast("date")


def latest_documents(docs: DataFrame) -> DataFrame:
    """One document per plate: latest fetch, then latest page, then the createdAt text that sorts last."""
    order = [F.col("consultado_en").desc(), F.col("pagina").desc(), F.col("createdAt").desc_nulls_last()]
    order += [F.col(c).desc_nulls_last() for c in ("typeName", "brandName", "lineName", "year", "vin",
                                                   "mainFuelType", "purchaseDate")]
    return latest_per_key(docs, "code", order)


def flatten_fleet_docs(docs: DataFrame) -> DataFrame:
    """Nested API documents as flat typed columns; an absent struct gives NULL fields."""
    return docs.select(
        F.col("code"), F.upper(text.strip_ws("typeName")).alias("type_name"), F.col("brandName").alias("brand"),
        F.col("lineName").alias("line"), F.col("year"), F.col("vin"), F.col("mainFuelType").alias("fuel"),
        F.col("odometer.lastMeter").alias("last_meter"), F.col("city.code").alias("city_code"),
        F.col("costCenter.name").alias("cost_center"), F.col("weightCapacity.value").alias("capacity"),
        F.col("owner.name").alias("owner"), F.col("createdBy.name").alias("created_by"),
        parse_api_timestamp("createdAt").alias("created_at"), parse_api_date("purchaseDate").alias("purchase_date"))


def ingest_fleet_docs(docs: DataFrame) -> DataFrame:
    return flatten_fleet_docs(latest_documents(docs))


def clean_cells(df: DataFrame, cols) -> DataFrame:
    """Strip white space in the given text columns; empty and null-like tokens become NULL."""
    return df.withColumns({c: text.clean_cell(c) for c in cols if c in df.columns})


def test_row(col: str, marker: str = TEST_MARKER) -> Column:
    return F.coalesce(F.upper(text.strip_ws(col)) == marker, F.lit(False))


def drop_test_records(df: DataFrame, col: str = "nombre_conductor", marker: str = TEST_MARKER,
                      observation: Observation | None = None) -> DataFrame:
    """Rows whose marker column is not the test marker (NULLs kept).

    With ``observation``, the number of removed rows is recorded while the
    rows stream through (no second pass); read it after the first action.
    Without the column nothing is removed.
    """
    flag = test_row(col, marker) if col in df.columns else F.lit(False)
    if observation is not None:
        df = df.observe(observation, F.count_if(flag).alias("removed"))
    return df.filter(~flag)


def usable_plate(col: str = "placa") -> Column:
    s = text.strip_ws(col)
    return s.isNotNull() & (s != "") & (F.lower(s) != "nan")


def collapse_feed(feed: DataFrame, cols=("marca", "linea", "modelo", "ciudad_conductor_txt", "estado_vehiculo",
                                         "cc_conductor")) -> DataFrame:
    """One row per plate (trimmed, upper-cased) with the column-wise maximum of
    trimmed non-empty values, so values may come from different rows.

    A grouped aggregation with map-side partial maxima: a plate repeated on
    many rows never becomes one large group in the shuffle.
    """
    rows = feed.filter(usable_plate("placa") & ~test_row("nombre_conductor"))
    aggs = []
    for c in cols:
        s = text.strip_ws(c)
        aggs.append(F.max(F.when(s != "", s)).alias(c))
    return rows.groupBy(F.upper(text.strip_ws("placa")).alias("placa")).agg(*aggs)


def plate_key(col) -> Column:
    return F.upper(text.strip_ws(col))


def feed_plates(feed: DataFrame) -> DataFrame:
    """Distinct plates (trimmed, upper-cased) of the usable, non-test feed rows."""
    rows = feed.filter(usable_plate("placa") & ~test_row("nombre_conductor"))
    return rows.select(plate_key("placa").alias("placa")).distinct()


def unlisted_plates(ops: DataFrame, feed: DataFrame, docs: DataFrame) -> DataFrame:
    """Shift plates known to neither the third-party feed nor the own-fleet documents.

    Shifts are reduced per plate first (partial aggregation), so the anti
    joins see one row per plate; the known-plate lists are de-duplicated
    before joining.
    """
    per_plate = (ops.withColumn("__p", plate_key("placa")).filter(F.col("__p").isNotNull() & (F.col("__p") != ""))
                 .groupBy(F.col("__p").alias("placa"))
                 .agg(F.count(F.lit(1)).alias("turnos"), F.min("fecha").alias("primera"), F.max("fecha").alias("ultima")))
    known = (feed.select(plate_key("placa").alias("placa"))
             .unionByName(docs.select(plate_key("code").alias("placa"))).filter(F.col("placa").isNotNull()).distinct())
    return per_plate.join(known, "placa", "left_anti")


def first_and_last_name(name_col: str) -> tuple[Column, Column]:
    name = text.strip_ws(name_col)
    return F.substring_index(name, " ", 1), F.substring_index(name, " ", -1)


def derive_logins(people: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Login per person: lower-case, accent-free surname plus first initial.

    One row per person (the greatest stripped name wins when a person has
    several). Different people may share a login; nothing de-duplicates them.
    """
    per_person = people.groupBy(id_col).agg(F.max(text.strip_ws(name_col)).alias("__name"))
    first, last = first_and_last_name("__name")
    return per_person.select(id_col, text.login_name(first, last).alias("login"))


def feed_people(feed: DataFrame) -> DataFrame:
    """Drivers named in the feed: (cc_conductor, nombre_conductor), test rows excluded."""
    return (feed.filter(F.col("cc_conductor").isNotNull() & F.col("nombre_conductor").isNotNull()
                        & ~test_row("nombre_conductor"))
            .select("cc_conductor", "nombre_conductor").distinct())


VEHICLE_COLUMNS = ("placa", "marca", "linea", "anio", "capacidad", "ciudad", "estado", "actualizado")
PEOPLE_COLUMNS = ("identificacion", "nombre", "telefono", "direccion", "estado", "actualizado")
LINK_COLUMNS = ("placa", "identificacion", "rol")


def empty_fleet_tables(spark) -> dict[str, DataFrame]:
    """Empty vehicle, people and link tables with the synced schemas."""
    return {
        "vehicles": spark.createDataFrame([], "placa string, marca string, linea string, anio int, "
                                              "capacidad decimal(10,2), ciudad string, estado string, actualizado date"),
        "people": spark.createDataFrame([], "identificacion string, nombre string, telefono string, "
                                            "direccion string, estado string, actualizado date"),
        "links": spark.createDataFrame([], "placa string, identificacion string, rol string"),
    }


def _merge_stamped(stored: DataFrame, fresh: DataFrame, keys) -> DataFrame:
    """Merge on every column but the change stamp; unchanged rows keep their stamp."""
    batch = fresh.withColumn("actualizado", F.lit(None).cast("date")).select(*stored.columns)
    compare = [c for c in stored.columns if c not in keys and c != "actualizado"]
    return changes.merge_changes(stored, batch, keys, compare)


def _collapsed_for_sync(feed: DataFrame) -> DataFrame:
    return collapse_feed(feed, ("marca", "linea", "modelo", "ciudad_conductor_txt", "capacidad", "estado_vehiculo",
                                "cc_conductor"))


def _driver_rows(feed: DataFrame) -> DataFrame:
    """Feed rows that name a driver id, test rows left out."""
    driver = text.strip_ws("cc_conductor")
    return feed.filter(~test_row("nombre_conductor")).withColumn("cc_conductor", driver).filter(driver != "")


def feed_people_status(feed: DataFrame) -> DataFrame:
    """People of the feed (identificacion, nombre, telefono, direccion, estado):
    the greatest stripped values per id, enabled if any of their rows is."""
    enabled = F.max(F.coalesce(F.lower(text.strip_ws("estado_vehiculo")) == "habilitado", F.lit(False)))
    return _driver_rows(feed).groupBy(F.col("cc_conductor").alias("identificacion")).agg(
        F.max(text.strip_ws("nombre_conductor")).alias("nombre"), F.max(text.strip_ws("celular_conductor")).alias("telefono"),
        F.max(text.strip_ws("direccion_conductor")).alias("direccion"),
        F.when(enabled, "Habilitado").otherwise("Inhabilitado").alias("estado"))


def feed_driver_links(feed: DataFrame) -> DataFrame:
    """(placa, identificacion, rol) for every driver of every plate in the feed."""
    return (_driver_rows(feed).filter(usable_plate("placa"))
            .select(plate_key("placa").alias("placa"), F.col("cc_conductor").alias("identificacion"),
                    F.lit("Conductor").alias("rol")).distinct())


def vehicle_people(feed: DataFrame) -> DataFrame:
    """Third-party vehicles with all their drivers, and the drivers without a vehicle.

    Only rows with a driver's id and name describe people. A driver without
    any plate has one row with empty vehicle columns."""
    rows = (clean_cells(feed, FEED_TEXT_COLUMNS).filter(~test_row("nombre_conductor"))
            .withColumn("placa", F.upper("placa")))
    named = rows.filter(F.col("cc_conductor").isNotNull() & F.col("nombre_conductor").isNotNull())
    enabled = F.max(F.coalesce(F.lower("estado_vehiculo") == "habilitado", F.lit(False)))
    people = named.groupBy(F.col("cc_conductor").alias("identificacion")).agg(
        F.max("nombre_conductor").alias("nombre"), F.max("celular_conductor").alias("telefono"),
        F.max("direccion_conductor").alias("direccion"),
        F.when(enabled, "Habilitado").otherwise("Deshabilitado").alias("estado_persona"))
    pairs = named.filter(F.col("placa").isNotNull()).select(F.col("cc_conductor").alias("identificacion"), "placa").distinct()
    states = rows.filter(F.col("placa").isNotNull()).groupBy("placa").agg(F.max("estado_vehiculo").alias("estado_vehiculo"))
    return people.join(pairs.join(states, "placa"), "identificacion", "left").select(
        "identificacion", "placa", "nombre", "telefono", "direccion", "estado_persona", "estado_vehiculo",
        F.when(F.col("placa").isNotNull(), "Conductor").alias("rol"))


def sync_vehicle_feed(feed: DataFrame, vehicles: DataFrame, people: DataFrame, links: DataFrame,
                      as_of) -> dict[str, DataFrame]:
    """Split the flat feed into vehicles, people and driver links and merge each.

    Vehicles are collapsed per plate; a person is enabled if any of their
    vehicles is; links (plate, person, role) only accumulate. Changed and
    new rows are stamped with ``as_of``. Each result carries an ``action``
    column (insert, update, same, kept).
    """
    stamp = F.lit(str(as_of)).cast("date")
    collapsed = _collapsed_for_sync(feed)
    new_vehicles = collapsed.select(
        "placa", "marca", "linea", text.try_cast("modelo", "int").alias("anio"),
        text.try_cast(F.regexp_replace("capacidad", ",", "."), "decimal(10,2)").alias("capacidad"),
        F.upper(text.fold_accents("ciudad_conductor_txt")).alias("ciudad"),
        F.initcap(F.lower("estado_vehiculo")).alias("estado"))
    merged_vehicles = _merge_stamped(vehicles, new_vehicles, ["placa"])
    merged_people = _merge_stamped(people, feed_people_status(feed), ["identificacion"])
    all_links = links.unionByName(feed_driver_links(feed)).distinct()

    def stamped(df):
        fresh = F.col("action").isin("insert", "update")
        return df.withColumn("actualizado", F.when(fresh, stamp).otherwise(F.col("actualizado")))

    return {"vehicles": stamped(merged_vehicles), "people": stamped(merged_people), "links": all_links}
