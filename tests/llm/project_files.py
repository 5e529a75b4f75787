"""Handwritten files for a fake project, independent of the filter's training data generator.

Tests replace placeholders such as ``@SECRET_KEY@`` and ``@PUBLIC_HEX@`` with random values.
"""

PROJECT_FILES = {
    ".env": """\
NODE_ENV=production
DATABASE_URL=postgres://shop:@SECRET_PASSWORD@@db.example.org:5432/shop?sslmode=require
REDIS_URL=redis://:@SECRET_PASSWORD@@cache.example.org:6379/0
SESSION_SECRET=@SECRET_HEX@
MAIL_HOST=smtp.example.org
MAIL_PASSWORD='@SECRET_PASSWORD@'
RELEASE_COMMIT=@PUBLIC_HEX@
UPLOAD_DIR=/var/lib/shop/uploads
""",
    "docker-compose.yml": """\
services:
  db:
    image: postgres:16.2-alpine
    environment:
      - POSTGRES_USER=shopkeeper
      - POSTGRES_PASSWORD=@SECRET_PASSWORD@
    volumes:
      - ./data:/var/lib/postgresql/data
  web:
    command: "gunicorn --workers 4 --bind 0.0.0.0:8000 shop.wsgi"
    environment:
      JAVA_OPTS: -Dkeystore.password=@SECRET_PASSWORD@
      PAYMENT_TOKEN: ${PAYMENT_TOKEN}
""",
    "scripts/backup.sh": """\
#!/bin/sh
mkdir -p /srv/backups/nightly
mysqldump -h db.example.org -u backup -p@SECRET_PASSWORD@ shop > shop.sql
curl -u uploader:@SECRET_PASSWORD@ --upload-file shop.sql https://files.example.org/inbox/
curl -H "Authorization: Bearer @SECRET_KEY@" "https://status.example.org/ping?job=nightly-backup"
vault-cli login --token @SECRET_KEY@ --region north-east-1
docker run -p 127.0.0.1:8080:80 --name storefront shop/web
git checkout @PUBLIC_HEX@
""",
    "conf/server.xml": """\
<server>
  <id>internal-releases</id>
  <username>release-robot</username>
  <password>@SECRET_PASSWORD@</password>
  <description>Uploads the nightly build to the mirror</description>
  <apiKey>@SECRET_KEY@</apiKey>
  <checksum>@PUBLIC_HEX@</checksum>
  <add name="Shop" connectionString="Server=db;User Id=shop;Password=@SECRET_PASSWORD@;" />
</server>
""",
    "shop/client.py": """\
BASE_URL = "https://api.example.org/v2/catalogue"
FEED = "https://feeds.example.org/rates.json?currency=EUR&access_key=@SECRET_KEY@"
client = Client(account="storefront", client_secret="@SECRET_KEY@", timeout=30)
password = os.environ["SHOP_PASSWORD"]
PASSWORD_HINT = "Use at least twelve characters"
log.info("token refreshed for %s", user.display_name)
headers = {"Content-Type": "application/json", "X-Api-Key": "@SECRET_HEX@"}
""",
    "package-lock.json": """\
{
  "name": "storefront-widgets",
  "resolved": "https://registry.example.org/left-margin/-/left-margin-1.3.0.tgz",
  "integrity": "sha1-@PUBLIC_KEY@",
  "gitHead": "@PUBLIC_HEX@"
}
""",
    "forum/thread-1841.txt": """\
Subject: Cannot log in since the update
It fails with "error: connection refused" at 12:45:07. My settings are
user=margarethe password=@SECRET_PASSWORD@ host=localhost
and the request id was @PUBLIC_KEY@. See https://docs.example.org/guides/troubleshooting-login
""",
}
