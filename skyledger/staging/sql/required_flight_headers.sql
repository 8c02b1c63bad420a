SELECT [
    'flightdate', 'reporting_airline', 'tail_number', 'flight_number_reporting_airline', 'origin',
    'dest', 'distance', 'crsdeptime', 'deptime', 'depdelayminutes', 'crsarrtime', 'arrtime',
    'arrdelayminutes', 'taxiout', 'wheelsoff', 'wheelson', 'taxiin', 'carrierdelay',
    'weatherdelay', 'nasdelay', 'securitydelay', 'lateaircraftdelay', 'cancelled',
    'cancellationcode'
] AS required
