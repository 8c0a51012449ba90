"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The platform went live on this date; offers dated earlier count from here.
PLATFORM_LAUNCH = "2022-01-11"

# Plays shorter than this many seconds are not views.
QUALIFIED_SECONDS = 120

# Value tiers, best first, with their numeric rank.
MEDAL_RANKS = {"Platinum": 3, "Gold": 2, "Silver": 1, "Bronze": 0}


def show_key(series_id: Column | str = "series_id", season: Column | str = "season_number",
             title_id: Column | str = "title_id") -> Column:
    """Series-season key for episodes, the asset id for films and events."""
    series_id, season, title_id = F.col(series_id) if isinstance(series_id, str) else series_id, \
        F.col(season) if isinstance(season, str) else season, \
        F.col(title_id) if isinstance(title_id, str) else title_id
    return F.when(series_id.isNotNull(),
                  F.concat(series_id, F.lit("-S"), F.coalesce(season, F.lit(1)).cast("string"))
                  ).otherwise(title_id)


def norm_code(c: Column | str, upper: bool = True) -> Column:
    """Trim a code and fold its case."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c)) if upper else F.lower(F.trim(c))


def is_main_video(c: Column | str = "video_type") -> Column:
    return norm_code(c, upper=False) == F.lit("main")


def qualified_play(min_seconds: int = QUALIFIED_SECONDS) -> Column:
    """Main video of at least ``min_seconds`` with a known asset."""
    return (is_main_video("video_type") & (F.col("play_seconds") >= F.lit(min_seconds))
            & F.col("title_id").isNotNull())


def month_start(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(c, "month")


def clamp_launch(ts: Column | str) -> Column:
    """Date of an offer start, raised to the platform launch date."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.greatest(F.to_date(ts), F.lit(PLATFORM_LAUNCH).cast("date"))


def medal_rank(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    expr = F.lit(None).cast("int")
    for name, rank in MEDAL_RANKS.items():
        expr = F.when(c == F.lit(name), F.lit(rank)).otherwise(expr)
    return expr


def most_frequent(c: Column | str) -> Column:
    """Most frequent value of a group, ties to the smallest value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.mode(c, deterministic=True)


def clean_amount(c: Column | str) -> Column:
    """Parse money text: '$12,345', ' 41,250.00 ', '(1,200)' (negative), '-' or '' (none)."""
    c = F.col(c) if isinstance(c, str) else c
    stripped = F.regexp_replace(c, r"[\$,\s]", "")
    negative = stripped.startswith("(") & stripped.endswith(")")
    core = F.regexp_replace(stripped, r"^\((.*)\)$", "$1")
    value = core.try_cast("double")
    return F.when(core.isin("", "-") | c.isNull(), F.lit(None).cast("double")) \
        .otherwise(F.when(negative, -value).otherwise(value))


def gap_days(c: Column | str) -> Column:
    """'17 days' gives 17, 'Day-and-Date' gives 0, anything else null."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.lower(F.trim(c))
    number = F.regexp_extract(t, r"^(-?\d+)\s*days?$", 1)
    return F.when(t == F.lit("day-and-date"), F.lit(0)) \
        .when(number != F.lit(""), number.cast("int")) \
        .otherwise(F.lit(None).cast("int"))


def norm_name(c: Column | str) -> Column:
    """Lower case, trimmed, inner runs of blanks reduced to one."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.lower(F.trim(c)), r"\s+", " ")


def match_words(c: Column | str) -> Column:
    """Words of a title name as matched across sources.

    Lower case; a trailing ', the' dropped; season marks (' s2', 'season 2')
    and bracketed text removed; anything but letters and digits separates words.
    """
    c = F.col(c) if isinstance(c, str) else c
    t = F.lower(F.trim(c))
    t = F.regexp_replace(t, r",\s*the\s*$", "")
    t = F.regexp_replace(t, r"\s+s\d+\b", " ")
    t = F.regexp_replace(t, r"season\s*\d+", " ")
    t = F.regexp_replace(t, r"\([^)]*\)|\[[^\]]*\]", " ")
    t = F.regexp_replace(t, r"[^\p{L}\p{N}]+", " ")
    return F.split(F.trim(F.regexp_replace(t, r"\s+", " ")), " ")


def search_key(c: Column | str, words: int = 3) -> Column:
    """Matching key of a title name across sources: its first ``words`` words."""
    return F.array_join(F.slice(match_words(c), 1, words), " ")


def probability_change(intercept: Column | str, effect: Column | str) -> Column:
    """How much a probability moves when ``effect`` joins its log odds ``intercept``."""
    base, effect = (F.col(c) if isinstance(c, str) else c for c in (intercept, effect))

    def probability(x: Column) -> Column:
        return 1 / (1 + F.exp(-x))

    return probability(base + effect) - probability(base)
