-- Party size and the mean outcome of the other members, each member once.
WITH everyone AS (
  SELECT 'labelled' AS side, PassengerId, Ticket, Survived FROM passengers_labelled
  UNION ALL SELECT 'unlabelled', PassengerId, Ticket, NULL FROM passengers_unlabelled
),
members AS (SELECT Ticket, PassengerId, avg(Survived) AS own FROM everyone GROUP BY ALL),
parties AS (SELECT Ticket, count(*) AS size, count(own) AS known, sum(own) AS total FROM members GROUP BY Ticket)
SELECT e.side, e.PassengerId, e.Ticket, p.size AS party_size, p.known - (m.own IS NOT NULL)::BIGINT AS others_known,
       CASE WHEN p.known > (m.own IS NOT NULL)::BIGINT
            THEN (p.total - coalesce(m.own, 0)) / (p.known - (m.own IS NOT NULL)::BIGINT) END AS others_rate
FROM everyone e JOIN members m USING (Ticket, PassengerId) JOIN parties p USING (Ticket)
