"""Declared schemas of the ticketing tables.

Times of day are ``int`` seconds since midnight, money is ``decimal(10,2)``
and the change feed's timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()
MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TICKET_FIELDS = (
    ("ticket_id", L), ("trip_id", L), ("customer_id", L), ("customer_name", S),
    ("employee_id", L), ("purchase_date", D), ("purchase_time", I),
    ("boarding_date", D), ("boarding_time", I), ("purchase_location_id", L),
    ("cabin_type_id", L), ("discount_id", L), ("final_price", MONEY),
)

# The twelve ticket columns a change can carry, in table order.
TICKET_VALUE_COLUMNS = [name for name, _ in TICKET_FIELDS[1:]]
TICKET_COLUMNS = [name for name, _ in TICKET_FIELDS]

SCHEMAS: dict[str, T.StructType] = {
    "tickets": _schema(*TICKET_FIELDS),
    "ticket_changes": _schema(
        ("change_id", L), ("op", S), ("changed_at", T.TimestampNTZType()),
        ("username", S), *TICKET_FIELDS),
    "trips": _schema(("trip_id", L), ("date", D), ("route_id", L), ("bus_id", L),
                     ("start_time_actual", I)),
    "routes": _schema(("route_id", L), ("weekday_id", L), ("scheduled_start_time", I),
                      ("scheduled_end_time", I), ("city_state_id_origin", L),
                      ("city_state_id_destination", L)),
    "buses": _schema(("bus_id", L), ("brand", S), ("model", S), ("license_plate", S),
                     ("capacity", I)),
    "customers": _schema(("customer_id", L), ("first_name", S), ("last_name", S),
                         ("birth_date", D), ("registration_date", D), ("email", S),
                         ("gender", S), ("phone1", S), ("phone2", S),
                         ("address_line1", S), ("address_line2", S), ("city_state_id", L)),
    "employees": _schema(("employee_id", L), ("first_name", S), ("last_name", S),
                         ("gender", S), ("birth_date", D), ("hire_date", D), ("email", S),
                         ("phone1", S), ("phone2", S)),
    "locations": _schema(("location_id", L), ("name", S), ("location_type_id", L)),
    "discounts": _schema(("discount_id", L), ("name", S), ("percentage", T.DecimalType(5, 2))),
    "cities_states": _schema(("city_state_id", L), ("name", S)),
    "weekdays": _schema(("weekday_id", L), ("name", S)),
    "cabin_types": _schema(("cabin_type_id", L), ("name", S)),
}

TABLE_NAMES = list(SCHEMAS)

# The audit log the change jobs append to.
AUDIT_SCHEMA = _schema(
    ("audit_id", L), ("audit_type", S), ("table_name", S), ("column_name", S),
    ("key_value", S), ("old_value", S), ("new_value", S),
    ("audit_date", T.TimestampNTZType()), ("username", S))
