SELECT * REPLACE (equipment_value::DOUBLE AS equipment_value) FROM registry_master
