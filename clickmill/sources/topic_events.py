"""Parse app events from the JSON payloads of broker records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmill.functions.json_values import (
    may_contain_string,
    get_string_field,
    with_json,
)
from clickmill.functions.text import to_time
from clickmill.sources.streams import subscribe
from clickmill.sources.tables import repartition_for_parsing

# Maps each event column to its JSON path in the payload.
_JSON_FIELD_PATHS = {
    "event_time": "time",
    "login_user_id": "loginUserId",
    "event_name": "eventName",
    "commodity_no": "eventVariable.commodity_no",
}


def subscribe_to_events(
    spark: SparkSession,
    source: str,
    topics: Sequence[str],
    event_name: str | None = None,
) -> DataFrame:
    """Stream records whose payload is a single JSON object, parsed into event columns.

    If ``event_name`` is given, only events with that name are returned.
    """
    records = subscribe(spark, source, topics)
    raw_json = col("msg_value")
    payload = col("payload")
    if event_name is not None:
        records = records.where(may_contain_string(raw_json, event_name))
    events = (
        with_json(repartition_for_parsing(records, source), raw_json, "payload")
        .where(payload.isNotNull())
        .withColumns(
            {
                name: get_string_field(payload, path)
                for name, path in _JSON_FIELD_PATHS.items()
            }
        )
        .withColumn("event_time", to_time(col("event_time")))
        .drop("msg_key", "msg_value", "payload")
    )
    return (
        events if event_name is None else events.where(col("event_name") == event_name)
    )
