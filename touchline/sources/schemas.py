"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def field_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of `schema` with fields added or overridden, preserving field order."""
    return struct(**{**field_types(schema), **types})


AREA = struct(id=LONG, name=TEXT, code=TEXT, flag=TEXT)
COMPETITION = struct(id=LONG, name=TEXT, code=TEXT, type=TEXT, emblem=TEXT)
TEAM = struct(id=LONG, name=TEXT, short_name=TEXT, tla=TEXT, crest=TEXT)
SEASON = struct(id=LONG, start_date=TEXT, end_date=TEXT, current_matchday=INT)
GOALS = struct(home=INT, away=INT)
SCORE = struct(winner=TEXT, duration=TEXT, full_time=GOALS, half_time=GOALS)

MATCH = struct(
    id=LONG,
    utc_date=TEXT,
    status=TEXT,
    matchday=INT,
    stage=TEXT,
    group_name=TEXT,
    last_updated=TEXT,
    venue=TEXT,
    area=AREA,
    competition=COMPETITION,
    season=extend_schema(SEASON, winner=struct(id=LONG, name=TEXT)),
    home_team=TEAM,
    away_team=TEAM,
    score=SCORE,
    referees=ArrayType(struct(id=LONG, name=TEXT, type=TEXT, nationality=TEXT)),
)

# The hourly series that the weather services return alongside `time`.
HOURLY_SERIES = (
    "temperature_2m",
    "relativehumidity_2m",
    "dewpoint_2m",
    "apparent_temperature",
    "precipitation",
    "rain",
    "snowfall",
    "snow_depth",
    "weathercode",
    "pressure_msl",
    "cloudcover",
    "visibility",
    "windspeed_10m",
    "winddirection_10m",
    "windgusts_10m",
)

WEATHER = struct(
    latitude=DOUBLE,
    longitude=DOUBLE,
    utc_offset_seconds=INT,
    timezone_name=TEXT,
    timezone_abbreviation=TEXT,
    elevation=DOUBLE,
    hourly_units=struct(time=TEXT, **dict.fromkeys(HOURLY_SERIES, TEXT)),
    hourly=struct(
        time=ArrayType(TEXT),
        **{
            name: ArrayType(LONG if name == "weathercode" else DOUBLE)
            for name in HOURLY_SERIES
        },
    ),
)

TABLE_ENTRY = struct(
    position=INT,
    team=TEAM,
    played_games=INT,
    form=TEXT,
    won=INT,
    draw=INT,
    lost=INT,
    points=INT,
    goals_for=INT,
    goals_against=INT,
    goal_difference=INT,
)

STANDINGS = struct(
    area=AREA,
    competition=COMPETITION,
    season=extend_schema(SEASON, winner=LONG),
    standings=ArrayType(
        struct(stage=TEXT, type=TEXT, group_name=TEXT, entries=ArrayType(TABLE_ENTRY))
    ),
)

COMMENT = struct(id=TEXT, body=TEXT, score=LONG, author=TEXT, created_utc=LONG)

THREAD = struct(
    thread_type=TEXT,
    thread_id=TEXT,
    title=TEXT,
    body=TEXT,
    created_utc=LONG,
    score=LONG,
    num_comments=LONG,
    comments=ArrayType(COMMENT),
)

DISCUSSION = struct(
    match_id=TEXT,
    match_date=TEXT,
    home_team=TEXT,
    away_team=TEXT,
    competition=TEXT,
    threads=ArrayType(THREAD),
)

LEAGUE = struct(
    id=LONG,
    name=TEXT,
    code=TEXT,
    emblem=TEXT,
    aliases=ArrayType(TEXT),
    current_season=struct(start_date=TEXT, end_date=TEXT, current_matchday=INT),
    teams=ArrayType(
        struct(id=LONG, name=TEXT, tla=TEXT, crest=TEXT, venue=TEXT, address=TEXT)
    ),
)

# Ingestion metadata columns that a feed adds to each document, used to order fetches.
FETCH_ORDER = ("fetched_at", "fetch_id")

INPUT_TABLES = {
    "match_docs": MATCH,
    "match_feed": struct(fetch_id=LONG, fetched_at=TIMESTAMP, **field_types(MATCH)),
    "weather_docs": struct(match_id=LONG, **field_types(WEATHER)),
    "standings_docs": struct(
        file_name=TEXT, fetch_date=DATE, competition_id=LONG, **field_types(STANDINGS)
    ),
    "league_feed": struct(fetch_id=LONG, fetched_at=TIMESTAMP, **field_types(LEAGUE)),
    "stored_teams": struct(
        id=LONG,
        name=TEXT,
        tla=TEXT,
        logo=TEXT,
        venue=TEXT,
        address=TEXT,
        league_id=LONG,
    ),
    "geocodes": struct(
        geocode_id=LONG, search_text=TEXT, result_rank=INT, lat_lon=TEXT
    ),
    "forum_threads": struct(
        fetch_id=LONG,
        thread_id=TEXT,
        title=TEXT,
        body=TEXT,
        created_utc=LONG,
        score=LONG,
        upvote_ratio=DOUBLE,
        num_comments=LONG,
        flair=TEXT,
        author=TEXT,
        url=TEXT,
        is_labelled=FLAG,
        label_match_id=LONG,
    ),
    "forum_comments": struct(
        comment_id=TEXT,
        thread_id=TEXT,
        body=TEXT,
        score=LONG,
        author=TEXT,
        created_utc=LONG,
        label_mood=TEXT,
    ),
    "discussion_docs": DISCUSSION,
    "quality_scans": struct(
        scan_id=LONG,
        scanned_table=TEXT,
        job_start_time=TIMESTAMP,
        job_quality_result=struct(score=DOUBLE),
    ),
    "raw_files": struct(file_path=TEXT, modified_at=TIMESTAMP, file_text=TEXT),
    "model_calls": struct(
        call_id=LONG,
        called_at=TIMESTAMP,
        match_date=DATE,
        league=TEXT,
        chunks=ArrayType(TEXT),
        is_finished=FLAG,
    ),
}
