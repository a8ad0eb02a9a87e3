SELECT id, CASE WHEN host_is_superhost = 't' THEN true WHEN host_is_superhost = 'f' THEN false END AS host_is_superhost, CASE WHEN host_identity_verified = 't' THEN true WHEN host_identity_verified = 'f' THEN false END AS host_identity_verified, CASE WHEN instant_bookable = 't' THEN true WHEN instant_bookable = 'f' THEN false END AS instant_bookable FROM listings_detailed
