SELECT sku,
       CASE WHEN z OR c THEN 'red' WHEN l OR w THEN 'yellow' ELSE 'green' END AS status,
       CASE WHEN NOT (z OR l OR c) AND w THEN ['Underperforming new product']
            ELSE list_filter([CASE WHEN z THEN 'Zombie product' END, CASE WHEN l THEN 'Losing money' END,
                              CASE WHEN c THEN 'Critical slow mover' END], lambda x: x IS NOT NULL) END AS issues
FROM lights
