SELECT code, mode, description FROM visa_types
