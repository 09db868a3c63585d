-- uses: sound_telemetry
SELECT line_id, regexp_extract(nominal[1], '\w+$') AS field_name, vehicle_id, (doc ->> nominal[1])::DOUBLE AS reading,
       if(reading < nominal[2], 'low', 'high') AS side
FROM (
    SELECT *, unnest([
        ('/GPS_Coordinates/Latitude', -33.46, -33.44), ('/GPS_Coordinates/Longitude', -70.68, -70.66),
        ('/Engine_RPM', 1500, 2500), ('/Engine_Load_Percentage', 30, 95), ('/Fuel_Level_Percentage', 5, 100),
        ('/Fuel_Consumption_Rate_L_hr', 5, 20), ('/Speed_km_h', 0, 60), ('/Odometer_km', 10000, 20000),
        ('/Operating_Hours', 1500, 3000), ('/Hydraulic_Pressure_psi', 2000, 3000), ('/Hydraulic_Fluid_Temp_C', 70, 100),
        ('/Engine_Coolant_Temp_C', 80, 105), ('/Battery_Voltage_V', 23.5, 25),
        ('/Accelerator_Pedal_Position_Percentage', 0, 100), ('/Brake_Pedal_Position_Percentage', 0, 100)
    ]) AS nominal
    FROM sound_telemetry
)
WHERE reading NOT BETWEEN nominal[2] AND nominal[3]
