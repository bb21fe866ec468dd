-- Lines of account KXR01.
SELECT row_id, merchant_id FROM export_lines WHERE contains(upper(merchant_id), 'KXR01')
