SELECT refined.* FROM corrected WHERE day IN (FROM months)
