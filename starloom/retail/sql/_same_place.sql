-- Whether line l is delivered to stored place g.
g.region IS NOT DISTINCT FROM l.region AND g.pais IS NOT DISTINCT FROM l.country
AND g.estado IS NOT DISTINCT FROM l.state AND g.ciudad IS NOT DISTINCT FROM l.city
AND g.mercado IS NOT DISTINCT FROM l.market AND g.codigo_postal = coalesce(l.postal_code, 'N/A')
