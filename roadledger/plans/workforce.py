"""Workforce reports: absences, directories, rosters and deadlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates, text
from ..operators.ranking import latest_per_key, top_n_pivot

OPEN_ABSENCE = 1


def absence_counts(absences: DataFrame, employee: str = "id_colaborador", state: str = "estado_actual",
                   open_value: int = OPEN_ABSENCE) -> DataFrame:
    """Total and open absences per employee who has any, with a yes/no flag.

    A grouped count with map-side partial counts: an employee with very many
    records never forms one large group in the shuffle.
    """
    counts = absences.groupBy(employee).agg(F.count(F.lit(1)).alias("total"),
                                            F.count_if(F.col(state) == open_value).alias("abiertas"))
    return counts.withColumn("tiene_abiertas", F.when(F.col("abiertas") > 0, F.lit("SI")).otherwise(F.lit("NO")))


def with_manager(employees: DataFrame, id_col: str = "id_colaborador", manager_col: str = "id_jefe",
                 name_col: str = "nombre", out_col: str = "nombre_jefe") -> DataFrame:
    """Each employee with the name of their manager: a one-level self join.

    An employee without a manager, or whose manager is unknown, gets NULL.
    The manager side is reduced to one name per id first, so an id listed
    twice cannot multiply rows.
    """
    managers = employees.groupBy(F.col(id_col).alias("__mid")).agg(F.max(name_col).alias(out_col))
    return (employees.join(managers, employees[manager_col] == managers["__mid"], "left").drop("__mid"))


def entitlement_matrix(users: DataFrame, permissions: DataFrame, hosts: DataFrame,
                       accounts: DataFrame | None = None) -> DataFrame:
    """Every (user, privilege, object, host) a user's department entitles them to.

    ``users`` (usuario, departamento), ``permissions`` (departamento,
    tipo_permiso, tipo_objeto, nombre_objeto) and ``hosts`` (departamento,
    host) meet on the department. With ``accounts`` (usuario, host) only
    existing accounts are kept. The result is a table to review; nothing is
    granted.
    """
    matrix = users.join(permissions, "departamento").join(hosts, "departamento")
    if accounts is not None:
        matrix = matrix.join(accounts.select("usuario", "host").distinct(), ["usuario", "host"], "left_semi")
    return matrix.select("usuario", "departamento", "tipo_permiso", "tipo_objeto", "nombre_objeto", "host")


def absence_details(absences: DataFrame, employees: DataFrame) -> DataFrame:
    """Every absence with the name of the employee who recorded it and its status label.

    ``absences`` has (id_inactividad, id_colaborador, fecha_inicio,
    id_registrador, estado_actual) and ``employees`` one row (id_colaborador,
    nombre) per id. Absences whose recorder is unknown are left out.
    """
    recorder = employees.select(F.col("id_colaborador").alias("id_registrador"), F.col("nombre").alias("registrado_por"))
    label = (F.when(F.col("estado_actual") == 1, "Abierta").when(F.col("estado_actual") == 0, "Cerrada")
             .otherwise("Desconocido"))
    return absences.join(recorder, "id_registrador").select(
        "id_inactividad", "id_colaborador", "fecha_inicio", "registrado_por", "estado_actual", label.alias("estatus"))


# ----------------------------------------------------------------------------- crews and directory

# Role ids of transport helpers and of operations supervisors and coordinators.
HELPER_ROLES = (11, 12, 14, 17, 39)
SUPERVISOR_ROLES = (21, 39, 63)
ACTIVE = "Activo"
NAME_PARTS = ("primer_nombre", "segundo_nombre", "primer_apellido", "segundo_apellido")


def active_crew(staff: DataFrame, cities: DataFrame, depots: DataFrame, roles=HELPER_ROLES,
                contractors: DataFrame | None = None) -> DataFrame:
    """Active staff in the given roles (plus active contractors), one row per
    depot of their city, without duplicates.

    ``staff`` has (id_cc, name parts, sede, cargo, estatus_colaborador);
    ``contractors`` (documento, nombre, ciudad, estatus); ``cities``
    (id_ciudad, nombre); ``depots`` (bases, ciudad). Cities and depots are
    small dimensions joined on the city id.
    """
    people = staff.filter(F.col("cargo").isin(list(roles)) & (F.col("estatus_colaborador") == ACTIVE)).select(
        F.col("id_cc").alias("identificacion"), F.concat_ws(" ", *NAME_PARTS).alias("nombre"),
        F.col("sede").alias("id_ciudad"))
    if contractors is not None:
        people = people.unionByName(contractors.filter(F.col("estatus") == ACTIVE).select(
            F.col("documento").alias("identificacion"), "nombre", F.col("ciudad").alias("id_ciudad")))
    c = cities.select("id_ciudad", F.col("nombre").alias("nombre_ciudad"))
    d = depots.select(F.col("ciudad").alias("id_ciudad"), F.col("bases").alias("base"))
    return (people.join(c, "id_ciudad").join(d, "id_ciudad")
            .select("identificacion", "nombre", "id_ciudad", "nombre_ciudad", "base").distinct())


def employee_directory(staff: DataFrame, departments: DataFrame, roles: DataFrame, as_of) -> DataFrame:
    """Employees with full name (fixed separators, so a missing middle name
    leaves a double space), age on ``as_of``, department and role."""
    d = departments.select(F.col("departamento_id").alias("departamento"), F.col("nombre").alias("nombre_depto"))
    r = roles.select(F.col("id_rol").alias("cargo"), F.col("cargo").alias("cargo_nombre"),
                     F.col("rol").alias("descrip_rol"))
    full = F.concat(F.col("primer_nombre"), F.lit(" "), F.coalesce(F.col("segundo_nombre"), F.lit("")), F.lit(" "),
                    F.col("primer_apellido"), F.lit(" "), F.col("segundo_apellido"))
    return staff.join(d, "departamento").join(r, "cargo").select(
        "tipo_id", "id_cc", "id_colaborador", *NAME_PARTS, full.alias("nombre_completo"), "fecha_nacimiento",
        dates.age_years("fecha_nacimiento", as_of).alias("edad"), "estatus_colaborador",
        F.col("departamento").alias("departamento_id"), "nombre_depto", F.col("cargo").alias("id_rol"),
        F.col("cargo_nombre").alias("cargo"), "descrip_rol")


def employee_names(staff: DataFrame) -> DataFrame:
    """The short list: id and full name with NULL parts left out."""
    return staff.select("id_colaborador", text.full_name(list(NAME_PARTS), "skip_nulls").alias("nombre_completo"))


# ----------------------------------------------------------------------------- contract amendments

# Contract fields an amendment may change, with the amendment column that carries the new value.
AMENDED_FIELDS = {"salario_base": "nuevo_salario", "termino_meses": "nueva_fecha_fin",
                  "aux_alimentacion": "nuevo_aux_alimentacion", "aux_transporte": "nuevo_aux_transporte",
                  "rodamiento": "nuevo_rodamiento", "turno": "nuevo_turno"}


def apply_amendments(contracts: DataFrame, employees: DataFrame, amendments: DataFrame):
    """Apply a batch of contract amendments; returns (contracts, employees).

    Per contract and field the last non-NULL new value (by ``seq``) wins; a
    blank shift is ignored. Each new amendment (``accion`` 'nueva') adds one
    to ``num_ultimo_otro_si`` (which stays NULL if NULL); edits re-apply
    values without counting. The last new role goes to the employee. One
    grouped aggregation per contract with ``max_by`` (combined map-side),
    then a left join back.
    """
    def last(value_col: str, extra=None):
        keep = F.col(value_col).isNotNull() if extra is None else F.col(value_col).isNotNull() & extra
        return F.max_by(F.when(keep, F.col(value_col)), F.when(keep, F.col("seq")))

    aggs = [last(src, (F.col(src) != "") if src == "nuevo_turno" else None).alias(f"__n_{dst}")
            for dst, src in AMENDED_FIELDS.items()]
    aggs += [F.count_if(F.col("accion") == "nueva").alias("__count"), last("nuevo_cargo").alias("__cargo"),
             F.max(F.when(F.col("nuevo_cargo").isNotNull(), F.col("seq"))).alias("__cargo_seq")]
    per_contract = amendments.groupBy(F.col("id_contrato").alias("__c")).agg(*aggs)
    x = contracts.join(per_contract, contracts["id_contrato"] == per_contract["__c"], "left")
    updated = {dst: F.coalesce(F.col(f"__n_{dst}"), F.col(dst)).cast(contracts.schema[dst].dataType)
               for dst in AMENDED_FIELDS}
    updated["num_ultimo_otro_si"] = (F.col("num_ultimo_otro_si") + F.coalesce(F.col("__count"), F.lit(0))) \
        .cast(contracts.schema["num_ultimo_otro_si"].dataType)
    new_contracts = x.withColumns(updated)
    roles = (x.filter(F.col("__cargo").isNotNull())
             .groupBy(F.col("id_colaborador").alias("__e"))
             .agg(F.max_by("__cargo", F.struct("__cargo_seq", "__c")).alias("__cargo")))
    e = employees.join(roles, employees["id_colaborador"] == roles["__e"], "left")
    new_employees = e.withColumn("cargo", F.coalesce(F.col("__cargo"), F.col("cargo")).cast(
        employees.schema["cargo"].dataType)).select(*employees.columns)
    return new_contracts.select(*contracts.columns), new_employees


# ----------------------------------------------------------------------------- status events

EVENT_STATUS = {"licencia": "Inactivo", "retiro": "Retirado"}


def apply_status_events(employees: DataFrame, contracts: DataFrame, users: DataFrame, events: DataFrame):
    """Apply leave and retirement events in ``seq`` order; returns
    (employees, contracts, users).

    A leave sets 'Inactivo', a retirement 'Retirado' and ends every contract
    of the employee; a retirement of an employee who was 'Activo' right
    before it also removes their user row. The status date moves only when
    an event really changes the status. Events are few per employee; they
    are ranked in a window partitioned by employee.
    """
    status_of = F.element_at(F.create_map(*[F.lit(x) for kv in EVENT_STATUS.items() for x in kv]), F.col("tipo"))
    ev = events.withColumn("__status", status_of).filter(F.col("__status").isNotNull())
    base = employees.select(F.col("id_colaborador").alias("__id"), F.col("estatus_colaborador").alias("__start"))
    ev = ev.join(base, ev["id_colaborador"] == base["__id"], "inner")
    w = Window.partitionBy("id_colaborador").orderBy("seq")
    ev = ev.withColumn("__prev", F.coalesce(F.lag("__status").over(w), F.col("__start")))
    ev = ev.withColumn("__changed", F.col("__status") != F.col("__prev"))
    per_employee = ev.groupBy(F.col("id_colaborador").alias("__e")).agg(
        F.max_by("__status", "seq").alias("__final"),
        F.max_by(F.when(F.col("__changed"), F.col("fecha")), F.when(F.col("__changed"), F.col("seq")))
        .alias("__since"),
        F.max(F.col("tipo") == "retiro").alias("__retired"),
        F.max((F.col("tipo") == "retiro") & (F.col("__prev") == ACTIVE)).alias("__drop_user"))
    e = employees.join(per_employee, employees["id_colaborador"] == per_employee["__e"], "left")
    new_employees = e.withColumns({
        "estatus_colaborador": F.coalesce(F.col("__final"), F.col("estatus_colaborador")),
        "fecha_estado": F.coalesce(F.col("__since"), F.col("fecha_estado")),
    }).select(*employees.columns)
    retired = per_employee.filter(F.col("__retired")).select(F.col("__e").alias("id_colaborador"))
    flag = retired.withColumn("__r", F.lit(True))
    c = contracts.join(flag, "id_colaborador", "left")
    new_contracts = c.withColumn("contrato_vigente", F.when(F.col("__r"), F.lit(False))
                                 .otherwise(F.col("contrato_vigente"))).select(*contracts.columns)
    dropped = per_employee.filter(F.col("__drop_user")).select(F.col("__e").alias("id_colaborador"))
    new_users = users.join(dropped, "id_colaborador", "left_anti")
    return new_employees, new_contracts, new_users


# ----------------------------------------------------------------------------- employee report

def _date_parts(c: str, prefix: str) -> dict:
    return {f"dia_{prefix}": F.dayofmonth(c), f"mes_{prefix}": dates.month_abbr_es(c), f"anio_{prefix}": F.year(c)}


def employee_report(employees: DataFrame, contracts: DataFrame, cities: DataFrame, roles: DataFrame,
                    exits: DataFrame | None = None, cost_centres: DataFrame | None = None,
                    contacts: DataFrame | None = None, social_security: DataFrame | None = None,
                    dependants: DataFrame | None = None) -> DataFrame:
    """One row per employee with their latest contract and exit, city, role,
    cost centre, personal contacts, social security and dependant count.

    Contracts with the employee's latest start date are all kept, as are
    exits on the latest exit date, so tied dates give several rows; so do
    several contacts of one type. The cost centre comes from a single latest
    contract (ties broken by contract id). Every small side is reduced per
    employee before its join: the windows and counts are partitioned by the
    employee id and combine map-side.

    ``employees`` (id_colaborador, tipo_id, id_cc, name parts,
    fecha_nacimiento, estatus_colaborador, sede, cargo); ``contracts``
    (id_contrato, id_colaborador, fecha_ingreso, tipo_contrato,
    termino_meses, id_centro_costo); ``exits`` (id_colaborador,
    fecha_retiro, motivo); ``cost_centres`` (id_centro_costo, centro_costo);
    ``contacts`` (id_colaborador, tipo, valor); ``social_security``
    (id_empleado, eps, pension); ``dependants`` (id_colaborador).
    """
    key = "id_colaborador"
    latest_contract = latest_per_key(contracts, key, [F.col("fecha_ingreso").desc()], keep_ties=True).select(
        key, "fecha_ingreso", "tipo_contrato", "termino_meses")
    x = employees.join(latest_contract, key, "left")
    if exits is not None:
        last_exit = latest_per_key(exits, key, [F.col("fecha_retiro").desc()], keep_ties=True).select(
            key, "fecha_retiro", "motivo")
        x = x.join(last_exit, key, "left")
    else:
        x = x.withColumns({"fecha_retiro": F.lit(None).cast("date"), "motivo": F.lit(None).cast("string")})
    c = cities.select(F.col("id_ciudad").alias("sede"), F.col("nombre").alias("ciudad"))
    x = x.join(c, "sede", "left")
    r = roles.select(F.col("id_rol").alias("cargo"), F.col("cargo").alias("cargo_nombre"))
    x = x.join(r, "cargo", "left")
    if cost_centres is not None:
        one = latest_per_key(contracts, key, [F.col("fecha_ingreso").desc(), F.col("id_contrato").desc()])
        cc = one.join(cost_centres, "id_centro_costo", "left").select(key, "centro_costo")
        x = x.join(cc, key, "left")
    else:
        x = x.withColumn("centro_costo", F.lit(None).cast("string"))
    for kind, out in (("email_personal", "email_personal"), ("movil_personal", "movil_personal")):
        if contacts is not None:
            k = contacts.filter(F.col("tipo") == kind).select(key, F.col("valor").alias(out))
            x = x.join(k, key, "left")
        else:
            x = x.withColumn(out, F.lit(None).cast("string"))
    if social_security is not None:
        ss = social_security.select(F.col("id_empleado").alias(key), "eps", "pension")
        x = x.join(ss, key, "left")
    else:
        x = x.withColumns({"eps": F.lit(None).cast("string"), "pension": F.lit(None).cast("string")})
    if dependants is not None:
        n = dependants.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
        x = x.join(n, key, "left")
    else:
        x = x.withColumn("__n", F.lit(None).cast("long"))
    count = F.coalesce(F.col("__n"), F.lit(0)).cast("long")
    full = F.concat(F.col("primer_nombre"), F.lit(" "), F.coalesce(F.col("segundo_nombre"), F.lit("")), F.lit(" "),
                    F.col("primer_apellido"), F.lit(" "), F.col("segundo_apellido"))
    x = x.withColumns({**_date_parts("fecha_ingreso", "ingreso"), **_date_parts("fecha_nacimiento", "nacimiento")})
    return x.select(
        "fecha_retiro", "motivo", "fecha_ingreso", "dia_ingreso", "mes_ingreso", "anio_ingreso",
        "estatus_colaborador", "tipo_id", "id_cc", key, *NAME_PARTS, full.alias("nombre_completo"),
        "fecha_nacimiento", "dia_nacimiento", "mes_nacimiento", "anio_nacimiento", "email_personal",
        "movil_personal", "tipo_contrato", "termino_meses", F.col("cargo_nombre").alias("cargo"), "centro_costo",
        "ciudad", "eps", "pension", F.when(count > 0, F.lit("SI")).otherwise(F.lit("NO")).alias("personas_a_cargo"),
        count.alias("numero"))


# ----------------------------------------------------------------------------- workforce roster

EXAM_WINDOW_DAYS = 60          # an exam due within this many days of the last one applies
DEFAULT_PROBATION_DAYS = 60
DEPENDANT_SLOTS = 4


def _latest_by_id(df: DataFrame, key: str, id_col: str) -> DataFrame:
    return latest_per_key(df, key, [F.col(id_col).desc()])


def workforce_roster(employees: DataFrame, contracts: DataFrame, cities: DataFrame, roles: DataFrame, as_of,
                     contacts: DataFrame | None = None, accounts: DataFrame | None = None,
                     banks: DataFrame | None = None, licences: DataFrame | None = None,
                     sizes: DataFrame | None = None, uniform_issues: DataFrame | None = None,
                     dependants: DataFrame | None = None) -> DataFrame:
    """The full roster: one row per employee and latest contract (tied start
    dates give several rows), with only the latest contact of each type,
    bank account, size record and uniform issue (greatest id), the monthly
    pay (four parts, NULL as 0), the manager's first name and surname, the
    licence for driver roles, the probation and medical-exam deadlines on
    ``as_of``, and the four youngest dependants spread into columns.

    Inputs besides those of ``employee_report``: ``employees`` also has
    id_jefe, fecha_emo, fecha_proximo_emo; ``contracts`` also has
    salario_base, aux_transporte, aux_alimentacion, rodamiento,
    num_ultimo_otro_si, turno, dias_pp; ``contacts`` (id_contacto,
    id_colaborador, tipo, valor); ``accounts`` (cuenta_id, id_colaborador,
    banco_id, tipo_cuenta, num_cuenta); ``banks`` (banco_id, nombre_banco);
    ``licences`` (id_colaborador, tipo_licencia, fecha_vencimiento_lic);
    ``sizes`` (id_talla, id_colaborador, talla_pantalon, talla_camisa,
    talla_botas); ``uniform_issues`` (id_entrega, id_colaborador,
    fecha_entrega); ``dependants`` (id_colaborador, nombre, genero,
    fecha_nacimiento). Each is reduced to one row per employee before its
    join, except the tied latest contracts.
    """
    key = "id_colaborador"
    null_s, null_d = F.lit(None).cast("string"), F.lit(None).cast("date")
    pay_parts = ("salario_base", "aux_transporte", "aux_alimentacion", "rodamiento")
    latest_contract = latest_per_key(contracts, key, [F.col("fecha_ingreso").desc()], keep_ties=True).select(
        key, "fecha_ingreso", "tipo_contrato", "termino_meses", *pay_parts, "num_ultimo_otro_si", "turno", "dias_pp")
    x = employees.join(latest_contract, key, "left")
    x = x.join(cities.select(F.col("id_ciudad").alias("sede"), F.col("nombre").alias("ciudad")), "sede", "left")
    x = x.join(roles.select(F.col("id_rol").alias("cargo"), F.col("cargo").alias("cargo_nombre"),
                            F.col("rol").alias("area_trabajo")), "cargo", "left")
    boss = employees.select(F.col(key).alias("id_jefe"), F.col("primer_nombre").alias("__jn"),
                            F.col("primer_apellido").alias("__ja"))
    x = x.join(boss, "id_jefe", "left")
    for kind in ("email_personal", "movil_personal", "email_corporativo"):
        if contacts is not None:
            one = _latest_by_id(contacts.filter(F.col("tipo") == kind), key, "id_contacto")
            x = x.join(one.select(key, F.col("valor").alias(kind)), key, "left")
        else:
            x = x.withColumn(kind, null_s)
    if accounts is not None:
        acc = _latest_by_id(accounts, key, "cuenta_id").select(key, "banco_id", "tipo_cuenta", "num_cuenta")
        if banks is not None:
            acc = acc.join(banks.select("banco_id", "nombre_banco"), "banco_id", "left")
        else:
            acc = acc.withColumn("nombre_banco", null_s)
        x = x.join(acc.drop("banco_id"), key, "left")
    else:
        x = x.withColumns({"tipo_cuenta": null_s, "num_cuenta": null_s, "nombre_banco": null_s})
    if licences is not None:
        lic = licences.groupBy(key).agg(F.max_by(F.struct("tipo_licencia", "fecha_vencimiento_lic"),
                                                 "fecha_vencimiento_lic").alias("__lic"))
        x = x.join(lic, key, "left").withColumns({"__tl": F.col("__lic.tipo_licencia"),
                                                  "__fl": F.col("__lic.fecha_vencimiento_lic")})
    else:
        x = x.withColumns({"__tl": null_s, "__fl": null_d})
    if sizes is not None:
        x = x.join(_latest_by_id(sizes, key, "id_talla").select(key, "talla_pantalon", "talla_camisa", "talla_botas"),
                   key, "left")
    else:
        x = x.withColumns({"talla_pantalon": null_s, "talla_camisa": null_s, "talla_botas": null_s})
    if uniform_issues is not None:
        x = x.join(_latest_by_id(uniform_issues, key, "id_entrega").select(
            key, F.col("fecha_entrega").alias("fecha_entrega_dotacion")), key, "left")
    else:
        x = x.withColumn("fecha_entrega_dotacion", null_d)
    slots = list(range(1, DEPENDANT_SLOTS + 1))
    if dependants is not None:
        counts = dependants.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
        youngest = top_n_pivot(dependants, key, [F.col("fecha_nacimiento").desc(), F.col("nombre").asc()],
                               DEPENDANT_SLOTS, {"nombre": "nombre_beneficiario", "genero": "genero_beneficiario",
                                                 "fecha_nacimiento": "fecha_nacimiento_beneficiario"})
        x = x.join(counts, key, "left").join(youngest, key, "left")
    else:
        x = x.withColumn("__n", F.lit(None).cast("long"))
        for i in slots:
            x = x.withColumns({f"nombre_beneficiario_{i}": null_s, f"genero_beneficiario_{i}": null_s,
                               f"fecha_nacimiento_beneficiario_{i}": null_d})
    count = F.coalesce(F.col("__n"), F.lit(0)).cast("long")
    driver_role = F.coalesce(F.col("cargo_nombre").contains("Conductor"), F.lit(False))
    probation = F.coalesce(F.col("dias_pp"), F.lit(DEFAULT_PROBATION_DAYS))
    pp_end = dates.deadline_end("fecha_ingreso", probation)
    pp_left = dates.days_left(pp_end, as_of)
    exam_gap = F.datediff("fecha_proximo_emo", "fecha_emo")
    pay = sum((F.coalesce(F.col(c), F.lit(0)) for c in pay_parts[1:]), F.coalesce(F.col(pay_parts[0]), F.lit(0)))
    full = F.concat(F.col("primer_nombre"), F.lit(" "), F.coalesce(F.col("segundo_nombre"), F.lit("")), F.lit(" "),
                    F.col("primer_apellido"), F.lit(" "), F.col("segundo_apellido"))
    dependant_cols = []
    for i in slots:
        dependant_cols += [f"nombre_beneficiario_{i}", f"genero_beneficiario_{i}", f"fecha_nacimiento_beneficiario_{i}",
                           dates.age_years(f"fecha_nacimiento_beneficiario_{i}", as_of).alias(f"edad_benef_{i}")]
    return x.select(
        key, "id_cc", full.alias("nombre_completo"), "estatus_colaborador", "fecha_ingreso", "tipo_contrato",
        "termino_meses", F.col("cargo_nombre").alias("cargo"), "area_trabajo", "ciudad", *pay_parts,
        pay.alias("salario_mes"), "num_ultimo_otro_si", "turno", "email_personal", "movil_personal",
        F.col("email_corporativo").alias("correo_corporativo"), "tipo_cuenta", "num_cuenta", "nombre_banco",
        "fecha_emo", "fecha_proximo_emo", exam_gap.alias("dias_disponibles"),
        F.when(exam_gap <= EXAM_WINDOW_DAYS, F.lit("APLICA")).otherwise(F.lit("NO APLICA")).alias("estado_emo"),
        dates.age_years("fecha_nacimiento", as_of).alias("edad"),
        F.concat(F.coalesce(F.col("__jn"), F.lit("")), F.lit(" "), F.coalesce(F.col("__ja"), F.lit("")))
        .alias("jefe_inmediato"),
        F.when(driver_role, F.col("__tl")).otherwise(F.lit("N/A")).alias("tipo_licencia"),
        F.when(driver_role, F.col("__fl")).alias("fecha_vencimiento_lic"),
        "talla_pantalon", "talla_camisa", "talla_botas", "fecha_entrega_dotacion",
        probation.alias("dias_pp"), pp_end.alias("pp_vence"), pp_left.alias("dias_disponibles_pp"),
        dates.deadline_status(pp_left).alias("estado_pp"),
        F.when(count > 0, F.lit("SI")).otherwise(F.lit("NO")).alias("personas_a_cargo"), count.alias("numero"),
        *dependant_cols)
