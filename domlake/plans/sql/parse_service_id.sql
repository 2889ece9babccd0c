SELECT DISTINCT raw_communal_service_id AS communal_service_id, communal_service_id AS service_id FROM cleaned_all
