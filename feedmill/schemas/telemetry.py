"""Schemas for the farm vehicle telemetry feed: keys, types, defaults and nominal values, in source order."""

from feedmill.schemas.model import Field, Span, record

_ON_OFF = ("On", "Off")
_GEARS = ("Neutral", "1st", "2nd", "3rd", "4th", "Reverse")
_ERROR_CODES = (None, "P0420", "U0100", "C1234")

# Readings that every vehicle reports in addition to its ID, timestamp and position.
FLAT_READINGS = (
    Field("Engine_RPM", "int", nominal=Span(1500, 2500)),
    Field("Engine_Load_Percentage", "int", nominal=Span(30, 95)),
    Field("Fuel_Level_Percentage", "int", nominal=Span(5, 100)),
    Field("Fuel_Consumption_Rate_L_hr", "float", nominal=Span(5, 20, 1)),
    Field("Speed_km_h", "float", nominal=Span(0, 60, 1)),
    Field("Odometer_km", "float", nominal=Span(10000, 20000, 1)),
    Field("Operating_Hours", "float", nominal=Span(1500, 3000, 1)),
    Field("Hydraulic_Pressure_psi", "int", nominal=Span(2000, 3000)),
    Field("Hydraulic_Fluid_Temp_C", "int", nominal=Span(70, 100)),
    Field("Engine_Coolant_Temp_C", "int", nominal=Span(80, 105)),
    Field("Battery_Voltage_V", "float", nominal=Span(23.5, 25, 1)),
    Field("Gear_Engaged", "string", nominal=_GEARS),
    Field("Accelerator_Pedal_Position_Percentage", "int", nominal=Span(0, 100)),
    Field("Brake_Pedal_Position_Percentage", "int", nominal=Span(0, 100)),
)


def _diagnostic_field(key: str, kind: str, nominal: Span) -> Field:
    """Create a numeric diagnostic field. Devices may omit it or send it as a string; both are valid."""
    return Field(
        key, kind, default=0.0 if kind == "float" else 0, lenient=True, nominal=nominal
    )


def _sensor_field(key: str, kind: str, nominal: Span | tuple | None = None) -> Field:
    """Create an implement sensor field, which is null if the implement lacks that sensor."""
    return Field(key, kind, nullable=True, nominal=nominal)


DIAGNOSTICS = record(
    "Diagnostic_Data",
    Field("Error_Code", "string", nullable=True, nominal=_ERROR_CODES),
    record(
        "Warning_Lights",
        Field("CheckEngineLight", "string", default="", nominal=_ON_OFF),
        Field("LowOilPressure", "string", default="", nominal=_ON_OFF),
        default={},
    ),
    record(
        "Component Temperatures_C",
        _diagnostic_field("Engine", "int", Span(85, 100)),
        _diagnostic_field("Transmission", "int", Span(75, 95)),
        _diagnostic_field("HydraulicSystem", "int", Span(80, 98)),
        default={},
    ),
    record(
        "Vibration",
        _diagnostic_field("Vibration_Index_X", "float", Span(0.3, 0.7, 2)),
        _diagnostic_field("Vibration_Index_Y", "float", Span(0.3, 0.7, 2)),
        _diagnostic_field("Vibration_Index_Z", "float", Span(0.3, 0.7, 2)),
        default={},
    ),
    Field(
        "Component_Wear_Indicators",
        "map",
        (Field("element", "float", lenient=True),),
        default={},
    ),
    nullable=True,
    blank_is_null=True,
)

VEHICLE = record(
    "VehicleTelemetry",
    Field("Vehicle_ID", "string"),
    Field("Timestamp", "string"),
    record(
        "GPS_Coordinates",
        Field("Latitude", "double", nominal=Span(-33.46, -33.44, 4)),
        Field("Longitude", "double", nominal=Span(-70.68, -70.66, 4)),
    ),
    *FLAT_READINGS,
    DIAGNOSTICS,
)

# A missing yield or soil object defaults to a struct of nulls; an explicit null is invalid for either.
IMPLEMENT = record(
    "Implement",
    _sensor_field("Implement_ID", "string"),
    record(
        "Section_Control_Status",
        _sensor_field("Section1", "string", _ON_OFF),
        _sensor_field("Section2", "string", _ON_OFF),
        _sensor_field("Section3", "string", _ON_OFF),
        nullable=True,
    ),
    _sensor_field("Flow_Rate_L_min", "double", Span(30, 60, 1)),
    _sensor_field("Seed_Rate_seeds_per_sq_m", "double", Span(5, 10, 1)),
    record(
        "Yield_Monitor_Data",
        _sensor_field("Yield_Moisture_Content_Percentage", "double", Span(10, 15, 1)),
        _sensor_field("Yield_Mass_Flow_Rate_kg_s", "double", Span(1, 3, 1)),
        _sensor_field("Yield_Rate_Per_Hectare_kg_ha", "double", Span(1000, 2000, 1)),
        default={},
    ),
    record(
        "Soil_Sensor_Data",
        _sensor_field("Soil_Moisture_Percentage", "double", Span(15, 25, 1)),
        _sensor_field("Soil_Temperature_C", "double", Span(18, 25, 1)),
        record(
            "Soil_Nutrient_Levels",
            _sensor_field("Nitrogen_ppm", "long", Span(10, 40)),
            _sensor_field("Phosphorus_ppm", "long", Span(5, 25)),
            _sensor_field("Potassium_ppm", "long", Span(20, 50)),
            nullable=True,
        ),
        default={},
    ),
    nullable=True,
)

# Schema of one input line: the vehicle fields followed by the implement record.
TELEMETRY_LINE = VEHICLE.with_members(IMPLEMENT)
