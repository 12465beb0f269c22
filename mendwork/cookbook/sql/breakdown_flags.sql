SELECT nota, if(nota IN (SELECT nota FROM ${breakdowns}), 1, 0) AS breakdown FROM notifications
