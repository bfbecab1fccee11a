-- Each item's lowest known stock.
SELECT isbn, min(ingoh) AS ingoh FROM on_hand WHERE isbn IS NOT NULL AND ingoh IS NOT NULL GROUP BY isbn
