-- Whether line l has stored order detail d.
d.modo_envio IS NOT DISTINCT FROM l.ship_mode AND d.prioridad IS NOT DISTINCT FROM l.order_priority
