-- Distinct valid codes of the two lookup lists, values as stored.
SELECT DISTINCT 'diagnosis' AS LookupName, DiagnosisCode_NoDec AS Code FROM diagnosis_codes
UNION ALL
SELECT DISTINCT 'service' AS LookupName, ServiceCode AS Code FROM service_codes
