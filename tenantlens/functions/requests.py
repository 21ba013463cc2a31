"""Readable description of a request's target, as shown in the audit trail."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenantlens import config
from tenantlens.functions.payload import payload_has_key


def describe_request(payload: Column, plant_name: Column, area_name: Column) -> Column:
    """Neither id key in the payload: the raw payload. Only ``plant_id``: the
    plant prefix and name (or the not-found text). Only ``plant_area_id``: the
    area prefix and name likewise. Both keys: NULL. A key holding JSON null
    counts as present."""
    has_plant = payload_has_key(payload, "plant_id")
    has_area = payload_has_key(payload, "plant_area_id")
    return (F.when(~has_plant & ~has_area, payload)
            .when(has_plant & ~has_area,
                  F.concat(F.lit(config.PLANT_NAME_PREFIX), F.coalesce(plant_name, F.lit(config.NAME_NOT_FOUND))))
            .when(~has_plant & has_area,
                  F.concat(F.lit(config.AREA_NAME_PREFIX), F.coalesce(area_name, F.lit(config.NAME_NOT_FOUND)))))
