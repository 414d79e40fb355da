"""Hand-built cases for the report-file, JSON, code, roster and workforce operators."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from roadledger.functions import codes
from roadledger.operators.children import explode_json_children
from roadledger.plans import rosters as R
from roadledger.plans import workforce
from roadledger.sources import catalog, files, html


def test_first_table_with_the_label_is_promoted(spark):
    rows = [("a.html", 0, 0, ["Reporte", "a"]), ("a.html", 0, 1, ["x", "manifiesto"]),
            ("a.html", 1, 0, ["titulo"]), ("a.html", 1, 1, [" manifiesto ", "placa"]), ("a.html", 1, 2, ["", ""]),
            ("a.html", 1, 3, ["M1", "P1"]), ("a.html", 1, 4, ["M2"]),
            ("a.html", 2, 1, ["manifiesto", "placa"]), ("a.html", 2, 3, ["later", "table"]),
            ("b.html", 0, 1, ["otra", "cosa"]), ("b.html", 0, 3, ["no", "label"])]
    raw = spark.createDataFrame(rows, html.ROWS_SCHEMA)
    # Table 0 of a.html has the label too, so it is the first match there.
    chosen = html.select_table_by_header(raw, "manifiesto", header_row=1)
    assert {(r.archivo, r.table_idx) for r in chosen.select("archivo", "table_idx").distinct().collect()} == {
        ("a.html", 0)}
    only_second = raw.filter(~((F.col("archivo") == "a.html") & (F.col("table_idx") == 0)))
    picked = html.promote_header(html.select_table_by_header(only_second, "manifiesto", 1), 1, 3,
                                 ["manifiesto", "placa", "fecha"])
    got = sorted((r.row_idx, r.manifiesto, r.placa, r.fecha) for r in picked.collect())
    assert got == [(3, "M1", "P1", None), (4, "M2", None, None)]


def test_newest_landed_file_per_folder(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    stamps = {("w1", "a.html"): 100, ("w1", "b.html"): 300, ("w1", "c.txt"): 900,
              ("w2", "x.xls"): 500, ("w2", "y.xls"): 500}
    for (folder, name), when in stamps.items():
        os.makedirs(os.path.join(root, folder), exist_ok=True)
        path = os.path.join(root, folder, name)
        with open(path, "w") as fh:
            fh.write(name)
        os.utime(path, (1_700_000_000 + when, 1_700_000_000 + when))
    newest = files.latest_file(files.landed_files(spark, root, (".html", ".xls")))
    got = {r.carpeta.rsplit("/", 1)[-1]: r.archivo for r in newest.collect()}
    assert got == {"w1": "b.html", "w2": "y.xls"}


def test_json_children_of_scalars_and_objects(spark):
    df = spark.createDataFrame([(1, '["OT-1", " ", "OT-2 "]', '[{"cc": "9", "fecha": ""}, {"cc": "8", "fecha": "2024-02-29"}]'),
                                (2, "not json", None)], "id int, ordenes string, personas string")
    orders = explode_json_children(df, "id", "ordenes")
    assert sorted((r.id, r.posicion, r.valor) for r in orders.collect()) == [(1, 1, "OT-1"), (1, 3, "OT-2")]
    people = explode_json_children(df, "id", "personas", "cc string, fecha string", date_fields=("fecha",))
    assert sorted((r.posicion, r.cc, r.fecha) for r in people.collect()) == [(1, "9", None),
                                                                            (2, "8", dt.date(2024, 2, 29))]


def test_composite_codes_propagate_nulls(spark):
    df = spark.createDataFrame([("BOG", "MDE", 2, "CM", 4, "Camisa", dt.datetime(2024, 3, 5, 7, 8, 9)),
                                ("BOG", None, 2, "CM", 4, "Gorra", dt.datetime(2024, 3, 5, 7, 8, 9))],
                               "o string, d string, drv int, c string, t int, kind string, ts timestamp")
    got = df.select(codes.route_rule("o", "d", "drv", "c", "t").alias("r"),
                    codes.lot_code(codes.uniform_type_code("kind"), "ts").alias("lot")).collect()
    assert [(r.r, r.lot) for r in got] == [("BOG-MDE2CM4", "LCA240305070809"), (None, "LX240305070809")]


def test_roster_priority_and_classes(spark):
    special = spark.createDataFrame([("abc1", "FDZ1")], "placa string, tipo_proveedor string")
    own = spark.createDataFrame([("ABC1",), ("OWN9",)], "placa string")
    third = spark.createDataFrame([(" own9 ",), ("TER1",)], "placa string")
    moto = spark.createDataFrame([("TER1",), ("MOT1",)], "placa string")
    roster = {r.placa: r.tipo_proveedor for r in R.vehicle_roster(special, own, third, moto).collect()}
    assert roster == {"ABC1": "FDZ1", "OWN9": "PYP", "TER1": "TCR", "MOT1": "TCR"}
    classes = R.vehicle_classes(own.withColumn("id_tipologia", F.lit(1)),
                                third.withColumn("id_tipologia", F.lit(13)), R.class_names(spark))
    assert sorted((r.placa, r.nombre, r.tipo_vinculacion) for r in classes.collect()) == [
        ("ABC1", "NKR", "Propio"), ("OWN9", "NKR", "Propio"), ("TER1", "NO ESPECIFICADO", "Tercero")]


def test_manager_names_and_entitlements(spark):
    staff = spark.createDataFrame([("1", "Ana", None), ("2", "Luis", "1"), ("3", "Eva", "7")],
                                  "id_colaborador string, nombre string, id_jefe string")
    got = {r.id_colaborador: r.nombre_jefe for r in workforce.with_manager(staff).collect()}
    assert got == {"1": None, "2": "Ana", "3": None}
    users = spark.createDataFrame([("ana", "TI"), ("luis", "OPS")], "usuario string, departamento string")
    perms = spark.createDataFrame([("TI", "INSERT", "TABLA", "t_x"), ("TI", "SELECT", "VISTA", "v_y")],
                                  "departamento string, tipo_permiso string, tipo_objeto string, nombre_objeto string")
    hosts = spark.createDataFrame([("TI", "a"), ("TI", "b"), ("OPS", "a")], "departamento string, host string")
    assert workforce.entitlement_matrix(users, perms, hosts).count() == 4
    accounts = spark.createDataFrame([("ana", "b")], "usuario string, host string")
    assert workforce.entitlement_matrix(users, perms, hosts, accounts).count() == 2


def test_sql_functions_fold_text(spark):
    catalog.register_functions(spark)
    row = spark.sql("SELECT remove_accents('Árbol ñandú') AS a, replace_enye('Ñandú') AS b, "
                    "login_name('José', 'Muñoz') AS c").first()
    assert (row.a, row.b, row.c) == ("Arbol ñandu", "Nandú", "munozj")


def test_workbook_cells_keep_their_row_and_column(spark):
    import io
    import zipfile

    from roadledger.sources import workbooks

    # A made-up two-sheet workbook: shared and inline strings, a number, a
    # skipped cell (B2) and a blank row the file leaves out (row 3).
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                    '<sheet name="otra" sheetId="1" r:id="rId1"/><sheet name="datos" sheetId="2" r:id="rId2"/>'
                    '</sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/'
                    '2006/relationships"><Relationship Id="rId1" Target="worksheets/a.xml"/>'
                    '<Relationship Id="rId2" Target="/xl/worksheets/b.xml"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>Remesa</t></si><si><r><t>RM</t></r>'
                    '<r><t>-1</t></r></si></sst>')
        zf.writestr("xl/worksheets/a.xml", f'<worksheet xmlns="{main}"><sheetData/></worksheet>')
        zf.writestr("xl/worksheets/b.xml", f'<worksheet xmlns="{main}"><sheetData>'
                    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>Valor</t></is></c></row>'
                    '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="C2"><v>12.5</v></c></row>'
                    '<row r="4"><c r="B4" t="b"><v>1</v></c></row></sheetData></worksheet>')
    parsed = workbooks.parse_workbook(buf.getvalue(), {"datos"})
    assert parsed == [(1, "datos", [(0, ["Remesa", "Valor"]), (1, ["RM-1", None, "12.5"]), (3, [None, "TRUE"])])]


def test_workbook_dates_are_told_by_their_format():
    import io
    import zipfile

    from roadledger.sources import workbooks

    # A made-up workbook: style 1 is a built-in date, 2 a date of its own, 3 a duration, 4 money with a text in quotes.
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    cells = [(0, "45000"), (1, "45000"), (2, "45000.75"), (3, "1.5"), (4, "45000"), (1, "0.3125"), (1, "59"), (1, "61"), (1, "-1")]

    def workbook(properties: str) -> list:
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}">{properties}<sheets>'
                        '<sheet name="datos" sheetId="1" r:id="rId1"/></sheets></workbook>')
            zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/'
                        '2006/relationships"><Relationship Id="rId1" Target="worksheets/a.xml"/></Relationships>')
            zf.writestr("xl/styles.xml", f'<styleSheet xmlns="{main}"><numFmts><numFmt numFmtId="164" formatCode="[$-240A]d/mm/yyyy\\ hh:mm"/>'
                        '<numFmt numFmtId="165" formatCode="[h]:mm"/><numFmt numFmtId="166" formatCode="#,##0&quot; pesos y dias&quot;;[Red]-#,##0"/>'
                        '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="166"/>'
                        '</cellXfs></styleSheet>')
            zf.writestr("xl/worksheets/a.xml", f'<worksheet xmlns="{main}"><sheetData><row r="1">'
                        + "".join(f'<c s="{style}"><v>{value}</v></c>' for style, value in cells) + "</row></sheetData></worksheet>")
        return workbooks.parse_workbook(buf.getvalue())[0][2][0][1]

    assert workbook("") == ["45000", "2023-03-15 00:00:00", "2023-03-15 18:00:00", "1.5", "45000", "07:30:00", "1900-02-28 00:00:00",
                            "1900-03-01 00:00:00", "-1"]
    assert workbook('<workbookPr date1904="1"/>')[1] == "2027-03-16 00:00:00"


def test_malformed_json_pages_are_set_aside(spark, tmp_path):
    # Made-up pages: an array, a single record, an array that is cut off, an error page, an empty array and an empty file.
    pages = {"a": '[{"n": 1, "v": "x"},\n {"n": 2}]', "b": '{"n": 3, "v": null}', "c": '[{"n": 4}, {"n": 5', "d": "<html>502</html>",
             "e": "[]", "f": ""}
    for name, body in pages.items():
        (tmp_path / f"{name}.json").write_text(body)
    records, malformed = files.read_json_pages(spark, str(tmp_path), "n long, v string")
    assert sorted(tuple(r) for r in records.collect()) == [(1, "x"), (2, None), (3, None)]
    assert {r.ruta[-6:]: r.contenido for r in malformed.collect()} == {"c.json": pages["c"], "d.json": pages["d"]}


def test_header_cleaning_keeps_repeated_names(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], [" Placa ", "Placa", "Fecha Llegada", "Valor"])
    out = html.normalize_headers(df, {"Valor": "valor"})
    assert out.columns == ["Placa", "Placa.1", "Fecha Llegada", "valor"]
    assert tuple(out.first()) == (1, 2, 3, 4)


def test_landed_json_pages_round_trip(spark, small_dir):
    import json

    docs = spark.read.parquet(f"{small_dir}/fleet_docs.parquet")
    rows = [r.asDict(recursive=True) for r in docs.collect()]
    folder = tempfile.mkdtemp(prefix="pages-")
    half = len(rows) // 2
    # One page as an array of records, the other as single-record files.
    with open(os.path.join(folder, "page_0.json"), "w") as fh:
        json.dump(rows[:half], fh, default=str)
    for i, r in enumerate(rows[half:]):
        with open(os.path.join(folder, f"page_1_{i}.json"), "w") as fh:
            json.dump(r, fh, default=str)
    back = files.read_json_records(spark, folder, docs.schema)
    assert back.count() == len(rows)
    assert back.select("code", "pagina").exceptAll(docs.select("code", "pagina")).count() == 0
