"""Build small feeds by hand for unit tests."""

from touchline.sources.schemas import SOURCE_SCHEMAS
from touchline.sources.tables import Sources

EVENT_FIELDS = SOURCE_SCHEMAS["event_main"].fieldNames()


def event_row(**values):
    """A full event_main row; unnamed columns are NULL."""
    return tuple(values.get(f) for f in EVENT_FIELDS)


def feed(spark, events=(), qualifiers=(), id_lists=(), types=((0, "touches"), (2, "turnover")),
         matches=(), bridge=(), seasons=()):
    def df(name, rows):
        return spark.createDataFrame(list(rows), SOURCE_SCHEMAS[name])
    return Sources(
        event_main=df("event_main", events),
        event_qualifiers=df("event_qualifiers", qualifiers),
        satisfied_event_types=df("satisfied_event_types", id_lists),
        event_types=df("event_types", types),
        monthly_matches=df("monthly_matches", matches),
        season_matches=df("season_matches", bridge),
        seasons=df("seasons", seasons),
    )
