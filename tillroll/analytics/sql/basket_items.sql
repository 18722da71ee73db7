SELECT DISTINCT doc_id, UPCNum FROM item_rows WHERE is_sale AND UPCNum IS NOT NULL
