"""Destination sign texts displayed on vehicles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    collect_list,
    concat_ws,
    sort_array,
    struct,
)

from transitloom.operators.gtfs.trips import headsigns
from transitloom.schema import DESTINATION, DESTINATION_VIA
from transitloom.sources.timetable import Timetable


def build_sign_texts(timetable: Timetable) -> DataFrame:
    """Build the ordered ``via_names`` and the full ``sign_text`` for each destination."""
    destination_names = headsigns(timetable)
    via_struct = struct("destinationviaordernr", "destinationcode", "headsign")
    via_names = (
        timetable[DESTINATION_VIA]
        .withColumnRenamed("destinationcodec", "destinationcode")
        .join(destination_names, DESTINATION.key)
        .groupBy("dataownercode", "destinationcodep")
        .agg(sort_array(collect_list(via_struct))["headsign"].alias("via_names"))
        .withColumnRenamed("destinationcodep", "destinationcode")
    )
    return destination_names.join(via_names, DESTINATION.key, "left").select(
        *DESTINATION.key,
        coalesce("via_names", array()).alias("via_names"),
        concat_ws(" via ", "headsign", array_join("via_names", ", ")).alias(
            "sign_text"
        ),
    )
