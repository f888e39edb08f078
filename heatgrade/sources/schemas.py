"""The declared schemas of the twelve source tables.

`id` is non-null and unique. `synced_at`, the time a row reached the server, is non-null. All other
columns are nullable, and any foreign key may reference a missing row.
"""

MEASUREMENT_TYPE = "decimal(9,3)"

SCHEMAS = {
    "plant": """
        id string, name string, is_deleted boolean,
        facilities array<struct<id: string, name: string, is_deleted: boolean>>""",
    "plant_reference": """
        plant_name string,
        montage struct<montage_name: string, montage_result: string>,
        inspection struct<inspection_name: string, inspection_result: string>,
        signatories array<struct<position: string, full_name: string>>""",
    "defect_type": f"""
        id string, name string, short_name string, t_max {MEASUREMENT_TYPE}, t_excess {MEASUREMENT_TYPE}""",
    "inspector": """
        id bigint, full_name string, position string, is_deleted boolean,
        plant_ids array<string>""",
    "equipment": """
        id string, name string, plant_id string, plant_name string,
        facility_id string, facility_name string, equipment_path string, equipment_depth int,
        equipment_type_name string, is_container boolean, is_deleted boolean,
        total_point_count bigint, total_sticker_count bigint,
        control_points array<struct<id: string, point_count: int, is_deleted: boolean>>""",
    "inspection": """
        id string, equipment_id string, inspector_id bigint, started_at timestamp_ntz,
        status string, is_deleted boolean, synced_at timestamp_ntz""",
    "inspection_step": f"""
        id string, inspection_id string, defect_id string, defect_type_id string,
        sticker_name string, unit_name string, started_at timestamp_ntz,
        is_sticker_present boolean, t_sticker string, is_test_ready boolean,
        t_environment {MEASUREMENT_TYPE}, t_similar_unit {MEASUREMENT_TYPE}, t_observed {MEASUREMENT_TYPE},
        measured_current {MEASUREMENT_TYPE}, nominal_current {MEASUREMENT_TYPE},
        is_attention_required boolean, is_resolved boolean, is_deleted boolean,
        image_ids array<string>, synced_at timestamp_ntz""",
    "equipment_defect": """
        id string, equipment_id string, unit_name string, status string,
        detected_at timestamp_ntz, resolved_at timestamp_ntz, is_deleted boolean""",
    "inspection_image": """
        id string, image_type string, original_file_name string, is_deleted boolean""",
    "sticker_installation": """
        control_point_id string, inspector_id bigint, installed_at timestamp_ntz,
        kind string, count int, synced_at timestamp_ntz""",
    "work_log": f"""
        id string, inspector_id bigint, plant_id string, started_at timestamp_ntz,
        completed_at timestamp_ntz, installation_percentage {MEASUREMENT_TYPE}""",
    "work_log_inspector": """
        work_log_id string, inspector_id bigint""",
}

# The event-time column used to partition each event table by month at ingestion.
EVENT_TIME_COLUMNS = {
    "inspection": "started_at",
    "inspection_step": "started_at",
    "sticker_installation": "installed_at",
    "work_log": "started_at",
}
EVENT_MONTH = "event_month"

# Reports filter steps by inspection time, so steps are also partitioned by inspection month.
INSPECTION_MONTH = "inspection_month"

# Ingested tables that grow with the fleet are partitioned by plant, with two extra partitions for
# rows that belong to multiple plants or to none.
PARTITION_PLANT = "filed_plant"
SEVERAL_PLANTS, NO_PLANT = "several", "none"

# The bucketed ingested tables and their bucket key, which is the inspection id.
BUCKET_KEYS = {"inspection": "id", "inspection_step": "inspection_id"}
