WITH placed AS (
    SELECT * REPLACE (CASE WHEN whs LIKE '631760%' THEN 'IPS' WHEN whs = '6318681' THEN 'DAMAGE'
                           ELSE 'ING' END AS whs)
    FROM movement_feed
    WHERE coalesce(acttype, '') NOT IN ('SS', 'IM', 'RT')
), routed AS (
    SELECT * REPLACE (CASE WHEN acttype IN ('??', 'HS', 'HD') THEN 'DAMAGE'
                           WHEN acttype IN ('DT', 'TC', 'TD', 'TE', 'TN', 'TH') THEN whs
                           ELSE fromloc END AS fromloc),
           CASE WHEN acttype IN ('??', 'HS', 'HD') THEN whs
                WHEN acttype = 'DT' THEN 'DAMAGE'
                WHEN acttype IN ('TC', 'TD', 'TE', 'TN', 'TH') THEN 'ING' END AS toloc
    FROM placed
)
SELECT row_pos, business_date, whs, ean, acttype, linenum, fromloc, toloc,
       CASE WHEN fromloc <> '' THEN abs(qty) ELSE qty END AS qty,
       CASE WHEN fromloc <> '' THEN abs(qty) END AS qtyreq,
       CASE WHEN fromloc <> '' THEN 'IPS_TRANS_' || strftime(business_date + 1, '%m%d%y') END AS ponum
FROM routed
