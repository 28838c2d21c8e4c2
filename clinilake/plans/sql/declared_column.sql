-- The columns of the thirteen tables, each written as name:type or name:type:linked table.
SELECT table_name, position, split_part(spec, ':', 1) AS column_name,
       split_part(spec, ':', 2) AS kind, nullif(split_part(spec, ':', 3), '') AS parent_table
FROM (
    SELECT table_name, unnest(specs) AS spec, generate_subscripts(specs, 1) AS position
    FROM (VALUES
        ('calendar', ['date_id:bigint', 'day_no:int', 'month_no:int', 'year_no:int']),
        ('locality', ['locality_id:bigint', 'locality_name:string', 'postal_code:string']),
        ('specialty', ['specialty_id:bigint', 'specialty_name:string']),
        ('cancellation_reason', ['reason_id:bigint', 'reason_name:string']),
        ('medication', ['medication_id:bigint', 'medication_name:string', 'current_price:int']),
        ('doctor', ['doctor_id:bigint', 'first_name:string', 'last_name:string']),
        ('facility', ['facility_id:bigint', 'locality_id:bigint:locality', 'facility_name:string']),
        ('doctor_specialty', ['doctor_specialty_id:bigint', 'doctor_id:bigint:doctor',
                              'specialty_id:bigint:specialty']),
        ('patient', ['patient_id:bigint', 'locality_id:bigint:locality', 'first_name:string',
                     'last_name:string', 'birth_date_id:bigint:calendar', 'has_coverage:boolean']),
        ('prescription', ['prescription_id:bigint', 'date_id:bigint:calendar']),
        ('prescription_item', ['item_id:bigint', 'prescription_id:bigint:prescription',
                               'medication_id:bigint:medication', 'price:int']),
        ('payment', ['payment_id:bigint', 'prescription_id:bigint:prescription',
                     'date_id:bigint:calendar', 'amount:int']),
        ('appointment', ['appointment_id:bigint', 'patient_id:bigint:patient',
                         'doctor_specialty_id:bigint:doctor_specialty',
                         'facility_id:bigint:facility', 'scheduled_date_id:bigint',
                         'attended_date_id:bigint', 'requested_date_id:bigint:calendar',
                         'reason_id:bigint:cancellation_reason',
                         'prescription_id:bigint:prescription', 'status:string',
                         'scheduled_time:time', 'attended_time:time'])
    ) AS declared (table_name, specs)
)
