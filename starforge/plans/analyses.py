"""Questions the star schema answers: arrivals by time, place, origin and climate.

Every analysis aggregates the fact first (partial aggregation combines hot
ports and countries map-side) and joins dimensions afterwards, to the much
smaller aggregate. Windows run over aggregated rows only, so a window
partition holds one port's or state's days or months, never its raw forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions import calendar_parts
from starforge.plans.arrivals import fact_frame
from starforge.plans.countries import country_frame
from starforge.plans.demographics import build_dim_us_state, clean_demographics
from starforge.session import bounded_broadcast, checkpointed
from starforge.sources.tables import Inputs


def _count() -> F.Column:
    return F.count(F.lit(1))


def arrivals_by_month(fact: DataFrame, dim_date: DataFrame | None = None) -> DataFrame:
    """Arrivals per calendar (year, month) of arrival date; late forms count there.

    With a stored date dimension the fact joins it on ``arrival_date``; without
    one the same calendar parts are computed from the date itself (the
    dimension holds every fact date, so both agree).
    """
    if dim_date is None:
        parts = calendar_parts("arrival_date")
        keyed = fact.where(F.col("arrival_date").isNotNull()).select(
            parts["year"].alias("year"), parts["month"].alias("month"))
    else:
        per_day = fact.groupBy("arrival_date").agg(_count().alias("n"))
        dates = bounded_broadcast(dim_date.select("date", "year", "month"))
        keyed = per_day.join(dates, per_day["arrival_date"] == dates["date"])
        return keyed.groupBy("year", "month").agg(F.sum("n").alias("arrivals"))
    return keyed.groupBy("year", "month").agg(_count().alias("arrivals"))


def arrivals_by_state_and_origin(fact: DataFrame) -> DataFrame:
    counts = fact.groupBy("us_state_code", "residence_country_code").agg(_count().alias("arrivals"))
    state_total = F.sum("arrivals").over(Window.partitionBy("us_state_code"))
    return counts.withColumn("share_pct", F.col("arrivals") / state_total * F.lit(100.0))


def arrivals_by_origin_climate(fact: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Arrivals per state and 5-degree band of the residence country's mean temperature."""
    counts = fact.groupBy("us_state_code", "residence_country_code").agg(_count().alias("n"))
    countries = bounded_broadcast(dim_country.select(F.col("code").alias("__code"),
                                                     "avg_temp_cels"))
    joined = counts.join(countries, counts["residence_country_code"] == countries["__code"], "left")
    band = (F.floor(F.col("avg_temp_cels") / F.lit(5.0)) * F.lit(5)).cast("int")
    return (joined.groupBy("us_state_code", band.alias("temp_band"))
            .agg(F.sum("n").alias("arrivals")))


def stay_days_by_visa_type(fact: DataFrame) -> DataFrame:
    return fact.groupBy("visa_type_code").agg(
        _count().alias("arrivals"),
        F.count("stay_days").alias("with_stay"),
        F.avg("stay_days").alias("mean_stay"),
        F.min("stay_days").alias("min_stay"),
        F.max("stay_days").alias("max_stay"))


def overstays_by_residence_country(fact: DataFrame) -> DataFrame:
    """Forms whose departure is later than the admitted-until date, per residence country."""
    over = F.col("departure_date") > F.col("allowed_stay_date")
    return (fact.groupBy("residence_country_code")
            .agg(_count().alias("arrivals"), F.count_if(over).alias("overstays"))
            .withColumn("overstay_pct", F.col("overstays") / F.col("arrivals") * F.lit(100.0)))


def arrivals_by_port_and_day(fact: DataFrame) -> DataFrame:
    return fact.groupBy("us_airport_code", "arrival_date").agg(_count().alias("arrivals"))


def late_forms_by_month(fact: DataFrame) -> DataFrame:
    """Share of forms per report month whose arrival lies before that month."""
    valid = F.col("report_month").between(1, 12) & F.col("report_year").between(1, 9999)
    month_start = F.when(valid, F.make_date("report_year", "report_month", F.lit(1)))
    return (fact.groupBy("report_year", "report_month")
            .agg(_count().alias("forms"),
                 F.count_if(F.col("arrival_date") < month_start).alias("late"))
            .withColumn("late_pct", F.col("late") / F.col("forms") * F.lit(100.0)))


def _ranked(counts: DataFrame, by: list[str], top: int) -> DataFrame:
    """Keep rows ranked ``top`` or better by arrivals within ``by``; ties all stay."""
    w = Window.partitionBy(*by).orderBy(F.col("arrivals").desc())
    return counts.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)


def top_ports_per_state(fact: DataFrame, top: int = 5) -> DataFrame:
    counts = (fact.where(F.col("us_state_code").isNotNull())
              .groupBy("us_state_code", "us_airport_code").agg(_count().alias("arrivals")))
    return _ranked(counts, ["us_state_code"], top)


def top_airlines_per_month(fact: DataFrame, top: int = 10) -> DataFrame:
    counts = (fact.where(F.col("airline_code").isNotNull())
              .groupBy("report_year", "report_month", "airline_code")
              .agg(_count().alias("arrivals")))
    return _ranked(counts, ["report_year", "report_month"], top)


def arrivals_per_capita_by_state(fact: DataFrame, dim_us_state: DataFrame) -> DataFrame:
    counts = (fact.where(F.col("us_state_code").isNotNull())
              .groupBy("us_state_code").agg(_count().alias("arrivals")))
    # A code may carry several state names; its population is theirs together.
    states = bounded_broadcast(dim_us_state.groupBy(F.col("us_state_code").alias("__code"))
                               .agg(F.sum("total_population").alias("total_population")))
    joined = counts.join(states, counts["us_state_code"] == states["__code"], "left")
    return joined.select(
        "us_state_code", "arrivals", "total_population",
        (F.try_divide(F.col("arrivals").cast("double"), F.col("total_population"))
         * F.lit(1000.0)).alias("per_1000"))


def arrivals_month_over_month(fact: DataFrame) -> DataFrame:
    """Arrivals per state and report month with the change from the previous month.

    The previous month's count comes from a join of the aggregate to itself
    shifted by one month: 0 when the state had no forms then, NULL when the
    fact has no forms at all in that month. The aggregate (one row per state
    and month) is staged once, so the fact is scanned once.
    """
    counts = checkpointed(fact.groupBy("us_state_code", "report_year", "report_month").agg(
        _count().alias("arrivals")))
    month_index = F.col("report_year").cast("int") * 12 + F.col("report_month").cast("int") - 1
    indexed = counts.withColumn("__m", month_index)
    months = indexed.select(F.col("__m").alias("__pm")).distinct()
    prev = indexed.select(F.col("us_state_code").alias("__ps"),
                          (F.col("__m") + 1).alias("__next"),
                          F.col("arrivals").alias("__prev"))
    with_prev = indexed.join(
        prev, indexed["us_state_code"].eqNullSafe(prev["__ps"]) & (indexed["__m"] == prev["__next"]),
        "left")
    with_month = with_prev.join(months, with_prev["__m"] - 1 == months["__pm"], "left")
    prev_arrivals = F.when(F.col("__pm").isNull(), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(F.col("__prev"), F.lit(0)).cast("bigint"))
    return with_month.select(
        "us_state_code", "report_year", "report_month", "arrivals",
        prev_arrivals.alias("prev_arrivals"),
        (F.try_divide((F.col("arrivals") - prev_arrivals).cast("double"),
                      F.when(prev_arrivals != 0, prev_arrivals)) * F.lit(100.0)).alias("change_pct"))


def rolling_7day_port_arrivals(fact: DataFrame) -> DataFrame:
    """Per port and arrival day: that day's arrivals and the 7 calendar days ending it."""
    daily = arrivals_by_port_and_day(fact).withColumn("__day", F.unix_date("arrival_date"))
    w = Window.partitionBy("us_airport_code").orderBy("__day").rangeBetween(-6, 0)
    return daily.select("us_airport_code", "arrival_date", "arrivals",
                        F.sum("arrivals").over(w).alias("arrivals_7d"))


def traveller_age_gender_profile(fact: DataFrame) -> DataFrame:
    band = (F.floor(F.col("person_age") / F.lit(10)) * F.lit(10)).cast("int")
    return fact.groupBy(band.alias("age_band"), "gender").agg(_count().alias("arrivals"))


def airports_per_state_by_type(dim_us_airport: DataFrame) -> DataFrame:
    return dim_us_airport.groupBy("us_state_code", "type").agg(_count().alias("airports"))


def port_city(port_text: F.Column) -> F.Column:
    """The city of a ``CITY, ST`` port label: text before the first comma, trimmed, upper-cased."""
    return F.upper(F.trim(F.substring_index(port_text, ",", 1)))


def city_temperatures_of_country(city_temps: DataFrame, country: str) -> DataFrame:
    """Mean non-NULL reading per upper-cased, trimmed city name of one country,
    pooling every coordinate of a name."""
    return (city_temps.where((F.col("country") == F.lit(country))
                             & F.col("average_temperature").isNotNull())
            .groupBy(F.upper(F.trim("city")).alias("city_key"))
            .agg(F.avg("average_temperature").alias("avg_temp_cels")))


def arrivals_by_destination_temperature(
    fact: DataFrame, ports: DataFrame, city_temps: DataFrame, country: str
) -> DataFrame:
    """Arrivals per port next to the mean temperature of the port's city."""
    counts = fact.groupBy("us_airport_code").agg(_count().alias("arrivals"))
    port_cities = ports.select(F.col("code").alias("__code"), port_city(F.col("port")).alias("__city"))
    temps = city_temperatures_of_country(city_temps, country)
    located = bounded_broadcast(
        port_cities.join(temps, port_cities["__city"] == temps["city_key"]), materialize=True)
    joined = counts.join(located, counts["us_airport_code"] == located["__code"])
    return joined.select("us_airport_code", "arrivals", "avg_temp_cels")


def temperature_correlation(by_port: DataFrame) -> DataFrame:
    """Sample Pearson correlation of arrivals and temperature across ports.

    NULL for fewer than two ports or a constant variable (no division error).
    """
    x, y = F.col("arrivals").cast("double"), F.col("avg_temp_cels")
    return by_port.agg(
        _count().alias("ports"),
        F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias("pearson_r"))


def city_mean_temperature(city_temps: DataFrame) -> DataFrame:
    return (city_temps.where(F.col("average_temperature").isNotNull())
            .groupBy("city")
            .agg(F.avg("average_temperature").alias("avg_temp_cels"),
                 _count().alias("readings")))


def country_monthly_climate_normals(readings: DataFrame) -> DataFrame:
    return (readings.where(F.col("average_temperature").isNotNull())
            .groupBy("country", F.month("dt").alias("month"))
            .agg(F.avg("average_temperature").alias("normal"), _count().alias("readings")))


def country_temperature_trend(readings: DataFrame) -> DataFrame:
    """Least-squares slope of yearly mean temperature per country, per decade."""
    yearly = (readings.where(F.col("average_temperature").isNotNull())
              .groupBy("country", F.year("dt").alias("year"))
              .agg(F.avg("average_temperature").alias("mean")))
    return yearly.groupBy("country").agg(
        _count().alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        (F.regr_slope("mean", F.col("year").cast("double")) * F.lit(10.0)).alias("slope_per_decade"))


def arrivals_by_visa_mode_and_month(fact: DataFrame, dim_visa_mode: DataFrame) -> DataFrame:
    """Arrivals per travel purpose (visa mode) and calendar month of arrival.

    Counted on the fact first, then named by the (small, size-checked) visa
    mode dimension; forms whose mode has no dimension row keep a NULL name.
    """
    counts = (fact.where(F.col("arrival_date").isNotNull())
              .groupBy("visa_mode_id",
                       F.year("arrival_date").cast("smallint").alias("year"),
                       F.month("arrival_date").cast("smallint").alias("month"))
              .agg(_count().alias("arrivals")))
    modes = bounded_broadcast(dim_visa_mode.select(F.col("id").alias("__id"),
                                                   F.col("name").alias("visa_mode")))
    joined = counts.join(modes, counts["visa_mode_id"] == modes["__id"], "left")
    return joined.select("visa_mode_id", "visa_mode", "year", "month", "arrivals")


def port_state_mismatch(fact: DataFrame, ports: DataFrame) -> DataFrame:
    """Arrivals whose port of entry lies in another state than the destination state.

    Per (port, port state, destination state) with the two states different:
    arrivals. Ports are counted on the fact first; the port list (bounded by
    the port dictionary) gives each port's state; foreign ports and ports
    without a state are left out.
    """
    counts = (fact.where(F.col("us_state_code").isNotNull())
              .groupBy("us_airport_code", "us_state_code").agg(_count().alias("arrivals")))
    states = bounded_broadcast(ports.where(F.col("state").isNotNull()).select(
        F.col("code").alias("__code"), F.col("state").alias("port_state")))
    joined = counts.join(states, counts["us_airport_code"] == states["__code"])
    return (joined.where(F.col("port_state") != F.col("us_state_code"))
            .select("us_airport_code", "port_state",
                    F.col("us_state_code").alias("destination_state"), "arrivals"))


def airport_elevation_profile(dim_us_airport: DataFrame) -> DataFrame:
    """Per state and airport type: airports, how many give an elevation, and the
    lowest, highest and mean elevation (feet) among those."""
    return dim_us_airport.groupBy("us_state_code", "type").agg(
        _count().alias("airports"),
        F.count("elevation_ft").alias("with_elevation"),
        F.min("elevation_ft").alias("min_elevation_ft"),
        F.max("elevation_ft").alias("max_elevation_ft"),
        F.avg("elevation_ft").alias("mean_elevation_ft"))


def arrivals_by_airline_and_port(fact: DataFrame) -> DataFrame:
    """Arrivals per port and airline (non-NULL) with the airline's share of the
    port's airline arrivals: carrier concentration at each port of entry."""
    counts = (fact.where(F.col("airline_code").isNotNull())
              .groupBy("us_airport_code", "airline_code").agg(_count().alias("arrivals")))
    port_total = F.sum("arrivals").over(Window.partitionBy("us_airport_code"))
    return counts.withColumn("share_pct", F.col("arrivals") / port_total * F.lit(100.0))


def departure_gap_by_visa_type(fact: DataFrame) -> DataFrame:
    """Days between actual departure and the admitted-until date, per visa type.

    Over forms with both dates: forms, mean, lowest and highest gap (positive
    means leaving after the admitted-until date), and the shares leaving late
    and more than 30 days early.
    """
    gap = F.datediff("departure_date", "allowed_stay_date")
    both = fact.where(F.col("departure_date").isNotNull()
                      & F.col("allowed_stay_date").isNotNull()).withColumn("__gap", gap)
    return (both.groupBy("visa_type_code")
            .agg(_count().alias("forms"),
                 F.avg("__gap").alias("mean_gap_days"),
                 F.min("__gap").alias("min_gap_days"),
                 F.max("__gap").alias("max_gap_days"),
                 F.count_if(F.col("__gap") > 0).alias("__late"),
                 F.count_if(F.col("__gap") < -30).alias("__early"))
            .select("visa_type_code", "forms", "mean_gap_days", "min_gap_days", "max_gap_days",
                    (F.col("__late") / F.col("forms") * F.lit(100.0)).alias("late_pct"),
                    (F.col("__early") / F.col("forms") * F.lit(100.0)).alias("early_30d_pct")))


def stay_length_by_origin_climate(fact: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Permitted stay per 5-degree temperature band of the residence country and
    visa mode: forms with a stay, mean and median stay in days.

    The median is exact; its per-group state is one count per distinct stay
    length, which stays small whatever the number of forms.
    """
    stays = fact.where(F.col("stay_days").isNotNull()).select(
        "residence_country_code", "visa_mode_id", "stay_days")
    countries = bounded_broadcast(dim_country.select(F.col("code").alias("__code"),
                                                     "avg_temp_cels"))
    joined = stays.join(countries, stays["residence_country_code"] == countries["__code"], "left")
    band = (F.floor(F.col("avg_temp_cels") / F.lit(5.0)) * F.lit(5)).cast("int")
    return (joined.groupBy(band.alias("temp_band"), "visa_mode_id")
            .agg(_count().alias("forms"), F.avg("stay_days").alias("mean_stay"),
                 F.median("stay_days").alias("median_stay")))


def busiest_arrival_days(fact: DataFrame, top: int = 3) -> DataFrame:
    """The days with the most arrivals in each report month, nationally, ties kept.

    Daily counts are aggregated first; the ranking window then holds one
    month's days (at most 31 rows per report month, plus late forms' days).
    """
    daily = (fact.where(F.col("arrival_date").isNotNull())
             .groupBy("report_year", "report_month", "arrival_date")
             .agg(_count().alias("arrivals")))
    return _ranked(daily, ["report_year", "report_month"], top)


# ---------------------------------------------------------------- jobs

# Country name the city-temperature source uses for the destination country.
DESTINATION_COUNTRY = "United Statia"


def run_arrivals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals_by_month(fact_frame(spark, data_dir))


def run_arrivals_by_state_and_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals_by_state_and_origin(fact_frame(spark, data_dir))


def run_arrivals_by_origin_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals_by_origin_climate(fact_frame(spark, data_dir), country_frame(spark, data_dir))


def run_stay_days_by_visa_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_days_by_visa_type(fact_frame(spark, data_dir))


def run_overstays_by_residence_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return overstays_by_residence_country(fact_frame(spark, data_dir))


def run_arrivals_by_port_and_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals_by_port_and_day(fact_frame(spark, data_dir))


def run_late_forms_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_forms_by_month(fact_frame(spark, data_dir))


def run_top_ports_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_ports_per_state(fact_frame(spark, data_dir))


def run_top_airlines_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_airlines_per_month(fact_frame(spark, data_dir))


def run_arrivals_per_capita_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    states = build_dim_us_state(clean_demographics(Inputs(spark, data_dir).city_demographics))
    return arrivals_per_capita_by_state(fact_frame(spark, data_dir), states)


def run_arrivals_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals_month_over_month(fact_frame(spark, data_dir))


def run_rolling_7day_port_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_7day_port_arrivals(fact_frame(spark, data_dir))


def run_traveller_age_gender_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return traveller_age_gender_profile(fact_frame(spark, data_dir))


def run_airports_per_state_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    from starforge.plans.airports import run_clean_airports

    return airports_per_state_by_type(run_clean_airports(spark, data_dir))


def run_arrivals_by_destination_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return arrivals_by_destination_temperature(
        fact_frame(spark, data_dir), inputs.port_codes, inputs.city_temperatures,
        DESTINATION_COUNTRY)


def run_arrivals_temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature_correlation(run_arrivals_by_destination_temperature(spark, data_dir))


def run_arrivals_by_visa_mode_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    from starforge.plans.dictionaries import build_dim_visa_mode

    modes = build_dim_visa_mode(Inputs(spark, data_dir).visa_modes)
    return arrivals_by_visa_mode_and_month(fact_frame(spark, data_dir), modes)


def run_port_state_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return port_state_mismatch(fact_frame(spark, data_dir), Inputs(spark, data_dir).port_codes)


def run_airport_elevation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from starforge.plans.airports import run_clean_airports

    return airport_elevation_profile(run_clean_airports(spark, data_dir))


def run_arrivals_by_airline_and_port(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals_by_airline_and_port(fact_frame(spark, data_dir))


def run_departure_gap_by_visa_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return departure_gap_by_visa_type(fact_frame(spark, data_dir))


def run_stay_length_by_origin_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_length_by_origin_climate(fact_frame(spark, data_dir), country_frame(spark, data_dir))


def run_busiest_arrival_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return busiest_arrival_days(fact_frame(spark, data_dir))


def run_city_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_mean_temperature(Inputs(spark, data_dir).city_temperatures)


def run_country_monthly_climate_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_monthly_climate_normals(Inputs(spark, data_dir).country_temperatures)


def run_country_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_temperature_trend(Inputs(spark, data_dir).country_temperatures)
