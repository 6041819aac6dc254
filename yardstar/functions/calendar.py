"""Calendar attributes and Brazilian national holidays, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_WIDTH = 9

# Fixed-date national holidays (month, day) and the first year each applies.
FIXED_HOLIDAYS = [
    (1, 1, 0),     # Confraternização Universal
    (4, 21, 0),    # Tiradentes
    (5, 1, 0),     # Dia do Trabalho
    (9, 7, 0),     # Independência do Brasil
    (10, 12, 0),   # Nossa Senhora Aparecida
    (11, 2, 0),    # Finados
    (11, 15, 0),   # Proclamação da República
    (11, 20, 2024),  # Dia Nacional de Zumbi e da Consciência Negra
    (12, 25, 0),   # Natal
]
# Movable national holiday: Good Friday, two days before Easter Sunday.
GOOD_FRIDAY_OFFSET = -2


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday of ``year`` (anonymous Gregorian computus)."""
    y = year
    a = F.pmod(y, F.lit(19))
    b = F.floor(y / 100)
    c = F.pmod(y, F.lit(100))
    d = F.floor(b / 4)
    e = F.pmod(b, F.lit(4))
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = F.pmod(19 * a + b - d - g + 15, F.lit(30))
    i = F.floor(c / 4)
    k = F.pmod(c, F.lit(4))
    l_ = F.pmod(32 + 2 * e + 2 * i - h - k, F.lit(7))
    m = F.floor((a + 11 * h + 22 * l_) / 451)
    month = F.floor((h + l_ - 7 * m + 114) / 31)
    day = F.pmod(h + l_ - 7 * m + 114, F.lit(31)) + 1
    return F.make_date(y.cast("int"), month.cast("int"), day.cast("int"))


def is_national_holiday(day: Column) -> Column:
    y, mo, d = F.year(day), F.month(day), F.dayofmonth(day)
    cond = F.lit(False)
    for month, dom, since in FIXED_HOLIDAYS:
        cond = cond | ((mo == month) & (d == dom) & (y >= since))
    good_friday = F.date_add(easter_sunday(y), GOOD_FRIDAY_OFFSET)
    return cond | (day == good_friday)


def holiday_name(day: Column) -> Column:
    y, mo, d = F.year(day), F.month(day), F.dayofmonth(day)
    names = ["Confraternização Universal", "Tiradentes", "Dia do Trabalho",
             "Independência do Brasil", "Nossa Senhora Aparecida", "Finados",
             "Proclamação da República", "Consciência Negra", "Natal"]
    expr = F.when(day == F.date_add(easter_sunday(y), GOOD_FRIDAY_OFFSET), F.lit("Sexta-feira Santa"))
    for (month, dom, since), name in zip(FIXED_HOLIDAYS, names):
        expr = expr.when((mo == month) & (d == dom) & (y >= since), F.lit(name))
    return expr


def padded_name(day: Column, pattern: str) -> Column:
    """English month ("MMMM") or weekday ("EEEE") name, blank-padded to 9."""
    return F.rpad(F.date_format(day, pattern), NAME_WIDTH, " ")


def weekday_sunday0(day: Column) -> Column:
    """Sunday = 0 ... Saturday = 6."""
    return F.dayofweek(day) - 1
