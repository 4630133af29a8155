"""Flat and wide tables from the two API feeds.

Forecast records (one per 3-hour slot and fetch) and repository stars and
branches arrive with their nesting intact. The staging models pull fields
out of the nested objects; the wide tables add a dense surrogate key.

Nested columns may arrive as structs or as JSON text (a payload field stored
as a JSON value); :func:`as_struct` accepts both, so the models read either
landing the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import date_parts, epoch_seconds, first_element, split_name
from quarry.operators.keys import dense_key
from quarry.schemas import BRANCHES, FORECASTS, STARGAZERS
from quarry.session import checkpoint_root


def as_struct(df: DataFrame, column: str, schema: T.DataType) -> Column:
    """A nested column as its declared type, parsing JSON text when needed."""
    if isinstance(df.schema[column].dataType, T.StringType):
        return F.from_json(F.col(column), schema)
    return F.col(column)


def _declared(schema: T.StructType, column: str) -> T.DataType:
    return schema[column].dataType


FORECAST_COLUMNS = [
    "dt_unix", "dt_txt", "fecha", "hora", "anio", "mes", "dia", "parte_dia", "latitud", "longitud",
    "ciudad", "pais", "ciudad_id", "condicion_codigo", "condicion_principal", "condicion_descripcion",
    "condicion_icono", "temperatura_c", "sensacion_termica_c", "temp_min_c", "temp_max_c",
    "humedad_pct", "presion_hpa", "presion_mar_hpa", "presion_suelo_hpa", "velocidad_viento_ms",
    "dir_viento_deg", "rafaga_viento_ms", "cobertura_nubes_pct", "prob_precipitacion",
    "lluvia_3h_mm", "visibilidad_m",
]


def flatten_forecast(raw: DataFrame, carry: dict[str, str] | None = None) -> DataFrame:
    """One typed row per forecast record; repeated records stay repeated.

    Calendar parts are read from the slot text ``dt_txt`` (not from the unix
    time); text that is not a timestamp gives NULL parts. The first weather
    condition is taken (all four fields NULL for an empty list); rain stays
    NULL when absent; no unit is converted. ``carry`` maps further raw
    columns to output names appended at the end.
    """
    nested = {name: as_struct(raw, name, _declared(FORECASTS, name))
              for name in ("sys", "weather", "main", "wind", "clouds", "rain", "city")}
    slot = F.col("dt_txt").try_cast("timestamp_ntz")
    day = F.to_date(slot)
    condition = first_element(nested["weather"])
    main, wind, city = nested["main"], nested["wind"], nested["city"]
    return raw.select(
        F.col("dt").alias("dt_unix"),
        "dt_txt",
        day.alias("fecha"),
        F.hour(slot).alias("hora"),
        *date_parts(day),
        nested["sys"].getField("pod").alias("parte_dia"),
        city.getField("coord").getField("lat").alias("latitud"),
        city.getField("coord").getField("lon").alias("longitud"),
        city.getField("name").alias("ciudad"),
        city.getField("country").alias("pais"),
        city.getField("id").alias("ciudad_id"),
        condition.getField("id").alias("condicion_codigo"),
        condition.getField("main").alias("condicion_principal"),
        condition.getField("description").alias("condicion_descripcion"),
        condition.getField("icon").alias("condicion_icono"),
        main.getField("temp").alias("temperatura_c"),
        main.getField("feels_like").alias("sensacion_termica_c"),
        main.getField("temp_min").alias("temp_min_c"),
        main.getField("temp_max").alias("temp_max_c"),
        main.getField("humidity").alias("humedad_pct"),
        main.getField("pressure").alias("presion_hpa"),
        main.getField("sea_level").alias("presion_mar_hpa"),
        main.getField("grnd_level").alias("presion_suelo_hpa"),
        wind.getField("speed").alias("velocidad_viento_ms"),
        wind.getField("deg").alias("dir_viento_deg"),
        wind.getField("gust").alias("rafaga_viento_ms"),
        nested["clouds"].getField("all").alias("cobertura_nubes_pct"),
        F.col("pop").alias("prob_precipitacion"),
        nested["rain"].getField("3h").alias("lluvia_3h_mm"),
        F.col("visibility").alias("visibilidad_m"),
        *[F.col(source).alias(name) for source, name in (carry or {}).items()],
    )


def latest_forecasts(raw: DataFrame) -> DataFrame:
    """Per city and 3-hour slot, the flat forecast from the latest fetch.

    A slot is forecast again by every later fetch; this keeps the newest one
    (``extraido_en`` is its fetch time). Repeated landings of the same record
    collapse to one row. Two different records from the same fetch for the
    same slot are resolved by their JSON text, so the choice is repeatable.
    The pick is a ``max_by`` aggregate, combined map-side before the shuffle,
    so a slot forecast by very many fetches costs one row per task.
    """
    record = F.struct(*[F.col(c) for c in raw.columns])
    newest = F.max_by(record, F.struct(F.col("extracted_at"), F.to_json(record)))
    latest = (raw.groupBy(F.col("city").getField("id").alias("city_key"), F.col("dt").alias("slot_key"))
              .agg(newest.alias("record"))
              .select("record.*"))
    return flatten_forecast(latest, carry={"extracted_at": "extraido_en"})


#: Column order of the wide forecast table: visibility moves next to the pressures.
FORECAST_WIDE_COLUMNS = (
    FORECAST_COLUMNS[:FORECAST_COLUMNS.index("presion_suelo_hpa") + 1]
    + ["visibilidad_m"]
    + [c for c in FORECAST_COLUMNS[FORECAST_COLUMNS.index("presion_suelo_hpa") + 1:] if c != "visibilidad_m"]
)


def forecast_wide(flat: DataFrame, order_by: list[str] | None = None) -> DataFrame:
    """The flat forecast with a dense ``pronostico_id`` 1..N, for reporting.

    By default ids follow the input's partitions (no shuffle). With
    ``order_by`` (a total order over the columns, e.g. every column) the same
    rows get the same ids on every rebuild, at the cost of a range shuffle.
    """
    return dense_key(flat.select(*FORECAST_WIDE_COLUMNS), "pronostico_id", order_by=order_by)


def forecast_drift(raw: DataFrame) -> DataFrame:
    """Per city and days ahead: how far temperature forecasts lay from the last one made for their slot.

    Records fetched twice count once, and those without a temperature not at all. Where
    several records share a slot's last fetch time, their mean is its last temperature.
    The last forecasts are settled on shared storage first, so that adaptive execution can split a
    slot that very many records share.
    """
    records = raw.distinct().select(as_struct(raw, "city", _declared(FORECASTS, "city"))["id"].alias("ciudad_id"), "dt", "extracted_at",
                                    as_struct(raw, "main", _declared(FORECASTS, "main"))["temp"].alias("temp")).where("temp is not null")
    checkpoint_root(raw.sparkSession)
    last = (records.groupBy("ciudad_id", "dt", "extracted_at").agg(F.avg("temp").alias("temp"))
            .groupBy(F.col("ciudad_id").alias("city"), F.col("dt").alias("slot"))
            .agg(F.max(F.struct("extracted_at", "temp")).alias("last")).checkpoint())
    ahead = F.floor((F.col("dt") - epoch_seconds("extracted_at")) / 86400).cast("int")
    return (records.join(last, F.col("ciudad_id").eqNullSafe(F.col("city")) & (F.col("dt") == F.col("slot")))
            .where(F.col("extracted_at") < F.col("last.extracted_at"))
            .groupBy("ciudad_id", ahead.alias("days_ahead"))
            .agg(F.count("*").alias("forecasts"), F.avg(F.abs(F.col("temp") - F.col("last.temp"))).alias("mean_change_c")))


def flatten_stars(raw: DataFrame) -> DataFrame:
    """User fields out of the user object, plus the star's calendar parts.

    Deleted accounts (NULL user) keep their row with NULL user fields; the
    repository text is kept exactly, letter case included.
    """
    user = as_struct(raw, "user", _declared(STARGAZERS, "user"))
    day = F.to_date("starred_at")
    return raw.select(
        F.col("user_id").alias("usuario_github_id"),
        user.getField("login").alias("usuario_login"),
        user.getField("type").alias("usuario_tipo"),
        user.getField("site_admin").alias("usuario_es_admin"),
        user.getField("html_url").alias("usuario_perfil_url"),
        user.getField("avatar_url").alias("usuario_avatar_url"),
        F.col("repository").alias("repositorio_nombre_completo"),
        "starred_at",
        day.alias("fecha"),
        *date_parts(day),
    )


def flatten_branches(raw: DataFrame) -> DataFrame:
    """Repository, branch name, commit hash and link, protection flag."""
    commit = as_struct(raw, "commit", _declared(BRANCHES, "commit"))
    return raw.select(
        F.col("repository").alias("repositorio_nombre_completo"),
        F.col("name").alias("rama_nombre"),
        commit.getField("sha").alias("rama_commit_sha"),
        commit.getField("url").alias("rama_commit_url"),
        F.col("protected").alias("rama_protegida"),
    )


ACTIVITY_COLUMNS = [
    "starred_at", "fecha", "anio", "mes", "dia", "usuario_github_id", "usuario_login", "usuario_tipo",
    "usuario_es_admin", "usuario_perfil_url", "usuario_avatar_url", "repositorio_nombre_completo",
    "repositorio_propietario", "repositorio_nombre", "rama_principal_nombre", "rama_principal_sha",
    "rama_principal_protegida",
]


def _branch_side(flat_branches: DataFrame) -> DataFrame:
    return flat_branches.select(
        F.col("repositorio_nombre_completo").alias("branch_repository"),
        F.col("rama_nombre").alias("rama_principal_nombre"),
        F.col("rama_commit_sha").alias("rama_principal_sha"),
        F.col("rama_protegida").alias("rama_principal_protegida"),
    )


def _activity(stars: DataFrame, branch_side: DataFrame) -> DataFrame:
    joined = stars.join(
        branch_side, stars["repositorio_nombre_completo"] == branch_side["branch_repository"], "left")
    repo = F.col("repositorio_nombre_completo")
    return joined.select(
        "starred_at", "fecha", "anio", "mes", "dia", "usuario_github_id", "usuario_login",
        "usuario_tipo", "usuario_es_admin", "usuario_perfil_url", "usuario_avatar_url",
        "repositorio_nombre_completo",
        split_name(repo, 1).alias("repositorio_propietario"),
        split_name(repo, 2).alias("repositorio_nombre"),
        "rama_principal_nombre", "rama_principal_sha", "rama_principal_protegida",
    )


def star_activity(flat_stars: DataFrame, flat_branches: DataFrame) -> DataFrame:
    """Each star joined to every branch of its repository (exact text).

    A star fans out over all branches of its repository; a star whose
    repository has no branch keeps one row with NULL branch columns. The
    owner is the text before the first ``/`` and the name the text up to the
    next one (``""`` when missing).

    The branch list is joined as is: the planner broadcasts it while its
    measured size is under the broadcast threshold; beyond that the join
    shuffles and adaptive execution splits the partition of a hot repository.
    """
    return _activity(flat_stars, _branch_side(flat_branches))


#: Branch names taken as a repository's main branch, most preferred first.
MAIN_BRANCH_NAMES = ("main", "master")


def main_branches(flat_branches: DataFrame, names: tuple[str, ...] = MAIN_BRANCH_NAMES) -> DataFrame:
    """At most one branch per repository: the first of ``names`` it has."""
    rank = F.lit(len(names))
    for i, branch in reversed(list(enumerate(names))):
        rank = F.when(F.col("rama_nombre") == branch, F.lit(i)).otherwise(rank)
    candidates = flat_branches.where(F.col("rama_nombre").isin(*names)).withColumn("rank", rank)
    best = F.min_by(F.struct("rama_nombre", "rama_commit_sha", "rama_commit_url", "rama_protegida"),
                    F.col("rank"))
    return (candidates.groupBy("repositorio_nombre_completo").agg(best.alias("b"))
            .select("repositorio_nombre_completo", "b.*"))


def star_activity_main_branch(flat_stars: DataFrame, flat_branches: DataFrame) -> DataFrame:
    """Star activity with one main branch per repository: one row per star.

    The branch list is settled on shared storage first. Both join sides are then plain
    shuffles, of which adaptive execution can split a hot repository's partition.
    """
    checkpoint_root(flat_branches.sparkSession)
    return _activity(flat_stars, _branch_side(main_branches(flat_branches).checkpoint()))


#: Column order of the wide star table: the login moves ahead of the user id.
ACTIVITY_WIDE_COLUMNS = [
    "starred_at", "fecha", "anio", "mes", "dia", "usuario_login", "usuario_github_id", "usuario_tipo",
    "usuario_es_admin", "usuario_perfil_url", "usuario_avatar_url", "repositorio_nombre_completo",
    "repositorio_propietario", "repositorio_nombre", "rama_principal_nombre", "rama_principal_sha",
    "rama_principal_protegida",
]


def star_activity_wide(activity: DataFrame, order_by: list[str] | None = None) -> DataFrame:
    """Star activity with a dense ``estrella_id`` 1..N, for reporting.

    A star with two branches gets two ids. ``order_by`` works as in
    :func:`forecast_wide`.
    """
    return dense_key(activity.select(*ACTIVITY_WIDE_COLUMNS), "estrella_id", order_by=order_by)
