select catalog_name || '.' || schema_name || '.' || table_name as table_name, table_type
from catalog_tables
where not is_temporary and catalog_name is not null and schema_name is not null
