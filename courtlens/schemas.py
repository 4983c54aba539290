"""Declared schemas and export column names."""

from pyspark.sql import types as T

# Raw head-to-head row: the 20 columns of a defender file, in file order,
# renamed to snake case, plus the id of the defender the file is named after.
RAW_MATCHUP_SCHEMA = T.StructType(
    [
        T.StructField("off_player", T.StringType()),
        T.StructField("gp", T.IntegerType()),
        T.StructField("matchup_min", T.StringType()),
        T.StructField("partial_poss", T.DecimalType(10, 1)),
        T.StructField("pts", T.IntegerType()),
        T.StructField("teampts", T.IntegerType()),
        T.StructField("ast", T.IntegerType()),
        T.StructField("tov", T.IntegerType()),
        T.StructField("blk", T.IntegerType()),
        T.StructField("fgm", T.IntegerType()),
        T.StructField("fga", T.IntegerType()),
        T.StructField("fg_pct", T.DoubleType()),
        T.StructField("fg3m", T.IntegerType()),
        T.StructField("fg3a", T.IntegerType()),
        T.StructField("fg3_pct", T.DoubleType()),
        T.StructField("ftm", T.IntegerType()),
        T.StructField("fta", T.IntegerType()),
        T.StructField("sfl", T.IntegerType()),
        T.StructField("def_player", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("slug", T.StringType()),
    ]
)
RAW_MATCHUP_COLUMNS = [f.name for f in RAW_MATCHUP_SCHEMA.fields]

# Box-score columns of a head-to-head table (everything but the opponent name
# and the clock text).
RAW_COUNT_COLUMNS = [
    "gp", "partial_poss", "pts", "teampts", "ast", "tov", "blk",
    "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "sfl",
]

# Header names of a defender CSV file, in file order, as the source writes
# them; note the two spaces in "PARTIAL  POSS".
RAW_CSV_HEADERS = [
    "OFF_PLAYER", "GP", "MATCHUP MIN", "PARTIAL  POSS", "PTS", "TEAMPTS",
    "AST", "TOV", "BLK", "FGM", "FGA", "FG%", "3PM", "3PA", "3P%", "FTM",
    "FTA", "SFL", "DEF_PLAYER", "SEASON",
]

# Header cells of a head-to-head page table, as the page shows them after
# whitespace runs are collapsed, mapped to raw column names.
PAGE_HEADER_TO_COLUMN = {
    "MATCHUP": "off_player",
    "GP": "gp",
    "MATCHUP MIN": "matchup_min",
    "PARTIAL POSS": "partial_poss",
    "PTS": "pts",
    "TEAMPTS": "teampts",
    "AST": "ast",
    "TOV": "tov",
    "BLK": "blk",
    "FGM": "fgm",
    "FGA": "fga",
    "FG%": "fg_pct",
    "3PM": "fg3m",
    "3PA": "fg3a",
    "3P%": "fg3_pct",
    "FTM": "ftm",
    "FTA": "fta",
    "SFL": "sfl",
}

ROSTER_SCHEMA = T.StructType(
    [
        T.StructField("player_url", T.StringType()),
        T.StructField("player", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("weight", T.IntegerType()),
        T.StructField("season", T.StringType()),
    ]
)
ROSTER_COLUMNS = [f.name for f in ROSTER_SCHEMA.fields]

FETCHED_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("season", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("slug", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

SCRAPE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# players output: engine names and the names written to players.csv.
PLAYERS_COLUMNS = ["player", "slug", "season", "team", "age", "height_in", "weight_lb"]

# matchups output: engine names, and the headers written to matchups.csv.
MATCHUPS_COLUMNS = [
    "offense_player", "defense_player", "season", "secs", "poss",
    "fg2m", "fg2a", "fg3m", "fg3a", "ftm", "fta", "ast", "tov",
]
MATCHUPS_CSV_HEADERS = [
    "offense_player", "defense_player", "SEASON", "SECS", "POSS",
    "2PM", "2PA", "3PM", "3PA", "FTM", "FTA", "AST", "TOV",
]

# stats output: engine names, and the headers written to stats.csv, where the
# total and counted possessions are spelled POSS and poss.
STATS_COLUMNS = [
    "player", "season", "poss_total", "adj_usg_rank", "freq_gte82", "freq_lte78",
    "freq_lte81", "freq_lte75", "poss_lte78", "poss_lte81", "poss_lte75",
    "poss_gte82", "poss_counted", "versatility_score_rank", "height", "weight",
]
STATS_CSV_HEADERS = [
    "player", "season", "POSS", "adj_usg_rank", "freq_gte82", "freq_lte78",
    "freq_lte81", "freq_lte75", "poss_lte78", "poss_lte81", "poss_lte75",
    "poss_gte82", "poss", "versatility_score_rank", "height", "weight",
]

# Opponent height bands, in the order the entropy sums them.
BANDS = ["lte75", "lte78", "lte81", "gte82"]
