from carelake.sources.schemas import raw_schema


def raw_frame(spark, name, rows):
    """A raw-source DataFrame from partial dict rows; missing columns are NULL."""
    schema = raw_schema(name)
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def encounter(eid, pid, date, discharge, etype="Inpatient", los=None, disposition="Home", facility="F1",
              code="I50.9", charges=1000.0, provider="Dr. A"):
    return {"encounter_id": eid, "patient_id": pid, "encounter_date": date, "encounter_time": "08:15",
            "discharge_date": discharge, "encounter_type": etype, "facility_id": "FAC1", "facility_name": facility,
            "department": "Medicine", "primary_diagnosis_code": code, "primary_diagnosis_description": f"dx {code}",
            "attending_provider": provider, "discharge_disposition": disposition, "length_of_stay_days": los,
            "total_charges": charges}
