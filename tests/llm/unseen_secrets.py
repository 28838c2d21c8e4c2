"""Holdout files for measuring how well a trained secret scanner generalizes.

The formats are absent from the starter findings. All credentials are synthetic and come from a
seeded random generator.
"""

import base64
import random
import string
import textwrap

ALPHANUMERIC = string.ascii_letters + string.digits
NOUNS = "maple river falcon copper winter garden planet marble tiger violet harbor candle".split()

# (template, value kind) pairs, where @@ is the placeholder for the generated value.
SECRET_TEMPLATES = [
    ("POSTGRES_USER=shop\nPOSTGRES_PASSWORD=@@\nPOSTGRES_DB=orders", "password"),
    ("datasource:\n    username: shop\n    password:   @@\n    pool: 5", "password"),
    ("DATABASE_URL=postgres://admin:@@@db:5432/shop", "password"),
    ("client = MongoClient('mongodb+srv://reader:@@@cluster0.example/logs')", "human"),
    ("broker amqp://:@@@10.0.0.7//", "password"),
    ('smtp_password  =  "@@"  # rotate yearly', "symbols"),
    ("define('DB_PASSWORD', '@@');", "symbols"),
    ('stripeKey := "@@"', "token"),
    ("Server=sql1;Database=crm;User Id=sa;Password=@@;Encrypt=true", "human"),
    ("machine files.example login ana password @@", "password"),
    ("docker login -u ci --password @@ registry.example", "password"),
    ('connection.setPassword("@@");', "symbols"),
    ("ENV NPM_AUTH_TOKEN @@", "hex"),
    ("PGPASSWORD=@@ psql -h warehouse -U etl", "password"),
    ("environment:\n  - JWT_SECRET=@@\n  - DEBUG=false", "base64"),
    ("curl -H 'X-Api-Key: @@' https://api.example/v2/items", "token"),
    ('<add key="StorageSecret" value="@@" />', "base64"),
    ('{"user":"bob","refresh_token":"@@","expires_in":3600}', "token"),
    ("connect(host='db', user='etl', passwd='@@', port=3306)", "human"),
    ("-----BEGIN DSA PRIVATE KEY-----\r\n@@\r\n-----END DSA PRIVATE KEY-----", "block"),
    (
        "-----BEGIN PGP PRIVATE KEY BLOCK-----\n\n@@\n-----END PGP PRIVATE KEY BLOCK-----",
        "block",
    ),
    ("I pasted @@ into the chat by mistake.", "vendor"),
]
BENIGN_TEMPLATES = [
    ('HTTP/1.1 200 OK\nETag: W/"@@"\nContent-Length: 512', "hex"),
    ('If-None-Match: "@@"', "hex"),
    ("![logo](data:image/jpeg;base64,@@)", "image"),
    ("background: url('data:image/gif;base64,@@') no-repeat;", "image"),
    ("FROM python@sha256:@@", "hex"),
    ("@@  release-2.4.tar.gz", "hex"),
    ("example.org/lib v1.4.2 h1:@@", "base64"),
    ("Content-MD5: @@", "base64"),
    (
        "-----BEGIN CERTIFICATE REQUEST-----\n@@\n-----END CERTIFICATE REQUEST-----",
        "block",
    ),
    (
        "-----BEGIN PGP PUBLIC KEY BLOCK-----\n\n@@\n-----END PGP PUBLIC KEY BLOCK-----",
        "block",
    ),
    ("https://video.example/watch?v=@@", "password"),
    ("2024-03-01 12:00:07 INFO span=@@ took 12ms", "hex"),
    ("password = os.environ['@@_PASSWORD']", "noun"),
    ("token: ${{ secrets.@@_TOKEN }}", "noun"),
    ("POSTGRES_PASSWORD_FILE=/run/secrets/@@", "noun"),
    ('<input type="password" name="@@" placeholder="Your password">', "noun"),
    ("def login(user: str, password: str, @@: int = 3) -> None:", "noun"),
    ("The secret @@ lay behind the wall, and the key was lost.", "noun"),
    ("Your password must not contain the word @@.", "noun"),
    ("API_KEY=<paste the @@ key here>", "noun"),
    ('cache.get(key="@@", default=None)', "noun"),
    ("Your booking reference is @@.", "password"),
    ('<div class="css-@@ row">', "password"),
]

# A second holdout set, written after feature selection.
EXTRA_SECRET_TEMPLATES = [
    ("[client]\nuser = backup\npassword\t= @@\nsocket = /tmp/mysql.sock", "password"),
    ("spring.mail.password=@@\r\nspring.mail.port=587", "human"),
    ("git clone https://deploy:@@@git.example/team/site.git", "hex"),
    ("jdbc:mysql://db.example:3306/hr?user=root&password=@@&useSSL=false", "password"),
    ('let slackBotToken: String = "@@"', "token"),
    ("$config['ldap']['bind_pass'] = '@@';", "symbols"),
    ('$env:AZURE_CLIENT_SECRET = "@@"', "base64"),
    ("requirepass @@\nmaxmemory 2gb", "token"),
    ("<server><id>nexus</id><passphrase>@@</passphrase></server>", "human"),
    ("//registry.example/:_authToken=@@", "hex"),
    ("headers = {'PRIVATE-TOKEN': '@@'}", "token"),
    ('client := api.New(api.WithToken("@@"))', "token"),
    ("kubectl create secret generic db --from-literal=password=@@", "password"),
    ("Connect-Server -User ops -Password '@@' -Force", "symbols"),
    ("AccountName=media;AccountKey=@@;EndpointSuffix=core.example", "base64"),
    ("Hi Sam, the new wifi password is @@ and the network is Guest.", "human"),
    ("  tls.key: |\n    -----BEGIN ENCRYPTED PRIVATE KEY-----\n@@\n", "block"),
    ("2024-05-02 WARN request rejected for @@ (rate limit)", "vendor"),
    ("SECRET_KEY_BASE ?= @@", "hex"),
    ('#define WIFI_PASS "@@"', "password"),
]
EXTRA_BENIGN_TEMPLATES = [
    ("index 3f2a..@@ 100644", "hex"),
    ("requests==2.31.0 --hash=sha256:@@", "hex"),
    ('{"_id": {"$oid": "@@"}, "status": "open"}', "hex"),
    ("Message-ID: <@@@mail.example>", "token"),
    ('Content-Type: multipart/mixed; boundary="@@"', "token"),
    ('<link rel="stylesheet" href="/static/app.@@.css">', "hex"),
    ('"image/png": "@@",', "image"),
    ("Transaction 0x@@ was confirmed in block 1932.", "hex"),
    ("ssh-ed25519 @@ ci@build", "base64"),
    ("-----BEGIN DH PARAMETERS-----\n@@\n-----END DH PARAMETERS-----", "block"),
    ("Tracking number: @@", "password"),
    ("if password == confirm_@@: save(user)", "noun"),
    ("token = lexer.next_@@(stream)", "noun"),
    ('password: "{{ vault_@@_password }}"', "noun"),
    ("mysql://user:password@localhost/@@", "noun"),
    ("secretName: @@-tls", "noun"),
    ("PRIMARY KEY (@@_id), FOREIGN KEY (user_id) REFERENCES users", "noun"),
    ('"forgot_password": "Forgot your @@?",', "noun"),
    ("Press any key to continue, or pass --@@ to skip.", "noun"),
    ("max_tokens: 4096\nstop_token: </@@>", "noun"),
]


def generate_value(rng: random.Random, kind: str) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def random_base64(*sizes: int) -> str:
        return base64.b64encode(rng.randbytes(rng.choice(sizes))).decode()

    noun = rng.choice(NOUNS)
    return {
        "password": random_string(ALPHANUMERIC, 8, 14),
        "symbols": random_string(f"{ALPHANUMERIC}!#%()*,.;[]|", 10, 18),
        "human": f"{noun.title()}{rng.choice(NOUNS)}{rng.randrange(2030)}!",
        "token": random_string(ALPHANUMERIC, 24, 70),
        "vendor": rng.choice("dop_ lin_api_ ghs_ gsk_".split())
        + random_string(ALPHANUMERIC, 32, 56),
        "hex": rng.randbytes(rng.choice([10, 16, 20, 32])).hex(),
        "base64": random_base64(16, 24, 32),
        "image": random_base64(40, 90, 600, 3000),
        "block": "\n".join(textwrap.wrap(random_base64(120, 600, 1700), 70)),
        "noun": noun,
    }[kind]


def generate_holdout_files(
    secret_templates: list, benign_templates: list, files_per_template: int = 50
) -> list[tuple]:
    """Return ``(doc_id, text, template, secret_span)`` rows; the span is None for benign files."""
    rng, files = random.Random(7), []
    for template, kind in secret_templates + benign_templates:
        for _ in range(files_per_template):
            value = generate_value(rng, kind)
            start = template.index("@@")
            secret_span = (
                (start, start + len(value))
                if (template, kind) in secret_templates
                else None
            )
            files.append(
                (len(files), template.replace("@@", value, 1), template, secret_span)
            )
    return files
