SELECT id, regexp_replace(room_type, '^\s+|\s+$', '', 'g') AS room_type, regexp_replace(property_type, '^\s+|\s+$', '', 'g') AS property_type, regexp_replace(neighbourhood_cleansed, '^\s+|\s+$', '', 'g') AS neighbourhood_cleansed FROM listings_detailed
