{diagnosis_procedure_pairs}
